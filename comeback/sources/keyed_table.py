"""A Parquet table with one row per key that supports batch upserts and deletes.

Rows are bucketed, by default on a hash of the key. Each batch reads only the affected buckets and rewrites them
to a new directory (copy-on-write). The new files become visible only once a commit record references them, so a
crash at any point leaves the previous version readable. Reads are plain Parquet scans.

Concurrent writers are not supported. Files are never deleted: cleaning up buckets that the latest commit no
longer references is left to the owner's retention policy.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comeback.errors import SchemaError
from comeback.functions.columns import quoted
from comeback.limits import TABLE_BUCKETS
from comeback.operators.skew import MAX_BROADCAST_KEYS
from comeback.sources.documents import list_names, read_document, write_document
from comeback.workspace import NO_COALESCE_CONF, tuned

# With this many hashed keys per bucket, the chance that a batch misses a given bucket is two in a billion.
DENSE_KEYS_PER_BUCKET = 20

# Each task writes rows directly and falls back to sorting only when it encounters a second bucket.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclasses.dataclass(frozen=True)
class Commit:
    """A table snapshot: the SQL bucket expression, each bucket's directory, the schema and writer metadata."""

    version: int
    bucket: str
    folders: dict[str, str]
    schema: dict
    notes: dict


class KeyedTable:
    """A handle to a table that may not exist yet. `bucket` is an optional integer SQL expression over the key."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        bucket: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.key = list(key)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(TABLE_BUCKETS.of(spark), n_partitions)
        # Match Spark's hash partitioning so that a shuffle on the key can also partition rows by bucket.
        self._first_bucket = (
            bucket or f"pmod(hash({', '.join(map(quoted, key))}), {n_buckets})"
        )
        self._partitions_are_buckets = bucket is None and n_buckets == n_partitions

    def latest(self) -> Commit | None:
        """Return the latest complete commit, or None if there is none."""
        for name in reversed(list_names(self.spark, f"{self.location}/commits")):
            record = read_document(self.spark, f"{self.location}/commits/{name}")
            if record is not None:
                return Commit(**record)
        return None

    def has_version(self, version: int) -> bool:
        """Return whether this version or a later one is committed, in which case a replayed batch must be skipped."""
        latest = self.latest()
        return latest is not None and latest.version >= version

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given buckets (all by default). Later commits do not affect the result."""
        commit = self._existing()
        folders = (
            folder
            for bucket, folder in commit.folders.items()
            if buckets is None or bucket in buckets
        )
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*(f"{self.location}/{folder}" for folder in folders))

    def read_near(self, keys: DataFrame, n_keys: int | None = None) -> DataFrame:
        """Read the buckets that may contain `keys`. Passing the key count as `n_keys` can avoid scanning `keys`."""
        return self.read(self._locate(keys, n_keys)[0])

    def check_schema(self, rows: DataFrame) -> None:
        """Raise `SchemaError` if column names or types differ from the stored schema, ignoring column order."""
        latest = self.latest()
        if latest is None:
            return
        stored_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(latest.schema)
        }
        mismatched_columns = sorted(
            {name for name, _ in stored_types.items() ^ set(rows.dtypes)}
        )
        if mismatched_columns:
            raise SchemaError(
                f"The batch differs from the stored table in {', '.join(mismatched_columns)}"
            )

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: Mapping | None = None,
        shuffled_by_key: bool = False,
    ) -> None:
        """Overwrite the table with `rows`.

        If the rows were just shuffled on the key, setting `shuffled_by_key` can avoid another shuffle.
        """
        commit = Commit(
            self._next_version(version),
            self._first_bucket,
            {},
            rows.schema.jsonValue(),
            dict(notes or {}),
        )
        if shuffled_by_key and self._partitions_are_buckets:
            with tuned(rows.sparkSession, NO_COALESCE_CONF):
                self._commit_with(rows, commit)
        else:
            self._commit_with(self._by_bucket(rows, commit), commit)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
        notes: Mapping | None = None,
        keys: DataFrame | None = None,
        n_keys: int | None = None,
    ) -> None:
        """Apply `upserts` and remove the keys in `deletes`. Keys must be unique across both inputs.

        Both inputs are evaluated more than once. If they are expensive, checkpoint them or supply their combined
        `keys` from a cheaper DataFrame. Passing the key count as `n_keys` can avoid scanning the keys.
        """
        latest = self.latest()
        if latest is None:
            self.replace(upserts, version, notes)
            return
        self.check_schema(upserts)
        if keys is None:
            keys = upserts.select(*map(quoted, self.key))
            if deletes is not None:
                keys = keys.union(deletes.select(*map(quoted, self.key)))
        affected, n_keys = self._locate(keys, n_keys)
        unaffected = {
            bucket: folder
            for bucket, folder in latest.folders.items()
            if bucket not in affected
        }
        commit = Commit(
            self._next_version(version),
            latest.bucket,
            unaffected,
            latest.schema,
            dict(notes or {}),
        )
        if n_keys <= MAX_BROADCAST_KEYS:
            unchanged_rows = self.read(affected).join(
                F.broadcast(keys), self.key, "left_anti"
            )
            rows = unchanged_rows.unionByName(self._by_bucket(upserts, commit))
        else:
            rows = self._by_bucket(
                self.read(affected)
                .join(keys, self.key, "left_anti")
                .unionByName(upserts),
                commit,
            )
        self._commit_with(rows, commit)

    def _existing(self) -> Commit:
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been committed at {self.location}")
        return commit

    def _next_version(self, requested: int | None) -> int:
        latest = self.latest()
        min_version = 0 if latest is None else latest.version + 1
        if requested is not None and requested < min_version:
            raise ValueError(
                f"Version {requested} of {self.location} is already committed"
            )
        return min_version if requested is None else requested

    def _locate(
        self, keys: DataFrame, n_keys: int | None
    ) -> tuple[Collection[str], int]:
        """Return the buckets to read for the given distinct keys, and the key count.

        If `n_keys` is large enough, skip bucket pruning and return all buckets.
        """
        buckets = self._existing().folders
        if n_keys is not None and n_keys >= DENSE_KEYS_PER_BUCKET * len(buckets):
            return buckets, n_keys
        counts = self._count_by_bucket(keys)
        return counts, sum(counts.values())

    def _count_by_bucket(self, keys: DataFrame) -> dict[str, int]:
        return dict(
            keys.groupBy(F.expr(f"string({self._existing().bucket})")).count().collect()
        )

    @staticmethod
    def _by_bucket(rows: DataFrame, commit: Commit) -> DataFrame:
        """Rebalance rows by bucket to reduce the number of output files. Very large buckets are still split."""
        return (
            rows.withColumn("_bucket", F.expr(commit.bucket))
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )

    def _commit_with(self, rows: DataFrame, commit: Commit) -> None:
        """Write complete buckets and commit them along with those already listed in `commit`."""
        folder = f"version-{commit.version:010d}"
        writer = rows.withColumn("_bucket", F.expr(commit.bucket)).write.option(
            "partitionOverwriteMode", "static"
        )
        with tuned(rows.sparkSession, _UNSORTED_WRITE_CONF):
            writer.parquet(f"{self.location}/{folder}", "overwrite", "_bucket")
        names = (
            name
            for name in list_names(self.spark, f"{self.location}/{folder}")
            if name.startswith("_bucket=")
        )
        folders = commit.folders | {
            name.removeprefix("_bucket="): f"{folder}/{name}" for name in names
        }
        record = dataclasses.asdict(dataclasses.replace(commit, folders=folders))
        write_document(
            self.spark, f"{self.location}/commits/{commit.version:010d}.json", record
        )
