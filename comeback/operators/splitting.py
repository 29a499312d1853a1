"""Split labelled rows into training, validation and test sets, and into cross-validation folds.

Within each label, rows are ordered by a seeded hash of their unique key. Exact split sizes then require only
the hashes at the boundary ranks, which are found with small aggregations. Rows are assigned by comparing their
hash with those constants, which needs no shuffle and is deterministic across partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from comeback.functions.columns import quoted
from comeback.functions.numbers import double

SEED = 42
N_FOLDS = 5
SPLITS = ("train", "validation", "test")
MAX_SORTED_ROWS = 1_000_000

_FOLD_SEED = 0
_BITS_PER_STEP = 8


class ClassCounts(NamedTuple):
    """Row counts for the negative (label 0) and positive (label 1) classes."""

    negative: int
    positive: int

    @property
    def total(self) -> int:
        """The total row count."""
        return self.negative + self.positive

    @property
    def ratio(self) -> float | None:
        """The negative-to-positive ratio, which is the positive-class weight that balances the classes."""
        return self.negative / self.positive if self.positive else None

    def without(self, other: ClassCounts) -> ClassCounts:
        """Subtract `other` from these counts."""
        return ClassCounts(
            self.negative - other.negative, self.positive - other.positive
        )

    def draw(self, one_in: int) -> ClassCounts:
        """Return the class counts of a stratified sample of `ceil(total / one_in)` rows.

        Rows are allocated by the largest remainder method, with ties going to label 0.
        """
        sample_size = -(-self.total // one_in)
        n_negative = (
            (2 * sample_size * self.negative + self.total) // (2 * self.total)
            if sample_size
            else 0
        )
        return ClassCounts(n_negative, sample_size - n_negative)


class DatasetSplit(NamedTuple):
    """Labelled rows with a `split` column, plus the overall and per-split class counts."""

    rows: DataFrame
    counts: ClassCounts
    sizes: dict[str, ClassCounts]

    def subset(self, name: str) -> DataFrame:
        """Return the rows of the named split. 'final_train' combines training and validation."""
        return self.rows.filter(
            "split != 'test'" if name == "final_train" else f"split = '{name}'"
        )


def count_classes(df: DataFrame, copies: str = "1") -> ClassCounts:
    """Count rows per label, weighting each row by the SQL expression `copies`."""
    count_exprs = (
        f"coalesce(sum({copies}) FILTER (WHERE label = {label}), 0)" for label in (0, 1)
    )
    return ClassCounts(*df.selectExpr(*count_exprs).first())


def balanced_weight_sql(counts: ClassCounts) -> str:
    """Build SQL for row weights that give each observed class equal total weight and sum to the row count."""
    n_labels = sum(count > 0 for count in counts)
    negative_weight, positive_weight = (
        counts.total / (n_labels * count) if count else 0 for count in counts
    )
    return f"if(label = 1, {double(positive_weight)}, {double(negative_weight)})"


def compute_split_sizes(counts: ClassCounts) -> dict[str, ClassCounts]:
    """Compute class counts for an 80/10/10 split by holding out 20% and using half of that for testing."""
    holdout = counts.draw(one_in=5)
    test = holdout.draw(one_in=2)
    return {
        "train": counts.without(holdout),
        "validation": holdout.without(test),
        "test": test,
        "final_train": counts.without(test),
    }


def stratified_split(df: DataFrame, key: str, seed: int = SEED) -> DatasetSplit:
    """Split 80/10/10 with exact sizes for each label."""
    histogram = _HashHistogram(df, key, seed)
    sizes = compute_split_sizes(histogram.counts)
    split_index_expr = histogram.cut([sizes[name] for name in SPLITS])
    return DatasetSplit(
        df.selectExpr("*", f"{_split_name_sql(split_index_expr)} AS split"),
        histogram.counts,
        sizes,
    )


def stratified_folds(df: DataFrame, key: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Add a 0-based `fold` column. Fold sizes differ by at most one, both overall and per label."""
    histogram = _HashHistogram(df, key, _FOLD_SEED)
    n_negative, n_positive = histogram.counts
    # Assign the remainder of label 0 to the first folds and that of label 1 to the last, to balance fold sizes.
    sizes = [
        ClassCounts(
            (n_negative + n_folds - 1 - fold) // n_folds, (n_positive + fold) // n_folds
        )
        for fold in range(n_folds)
    ]
    return df.selectExpr("*", f"{histogram.cut(sizes)} AS fold")


def assign_stable_split(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add a roughly 80/10/10 `split` based only on the key hash, so new rows never change existing assignments."""
    bucket_expr = f"pmod({_hash(key, seed)}, 10)"
    return df.selectExpr(
        "*", f"{_split_name_sql(f'int(greatest({bucket_expr} - 7, 0))')} AS split"
    )


def _hash(key: str, seed: int) -> str:
    return f"xxhash64({seed}L, {quoted(key)})"


def _split_name_sql(index: str) -> str:
    return f"array{SPLITS}[{index}]"


class _BucketRank(NamedTuple):
    """A row's 1-based rank within its label and bucket, where a bucket is a range of hashes."""

    label: int
    bucket: int
    rank: int

    def narrowed(
        self, first_bucket: int, sizes: Mapping[tuple[int, int], int]
    ) -> _BucketRank:
        """Return this row's position after its bucket is split into sub-buckets numbered from `first_bucket`."""
        rank = self.rank
        for bucket in range(first_bucket, first_bucket + (1 << _BITS_PER_STEP)):
            size = sizes.get((self.label, bucket), 0)
            if rank <= size:
                return _BucketRank(self.label, bucket, rank)
            rank -= size
        raise RuntimeError("The rows changed while they were being split")


class _HashHistogram:
    """Row counts by label and hash prefix, used to find the hash at a given rank without a full sort."""

    def __init__(self, df: DataFrame, key: str, seed: int):
        self._hash = _hash(key, seed)
        self._hashed = df.selectExpr(
            "if(label IN (0, 1), int(label), raise_error('Labels must be 0 or 1')) AS label",
            f"{self._hash} AS hash",
        )
        self._sizes = self._bucket_sizes(self._hashed, _BITS_PER_STEP)
        totals = (
            sum(
                size
                for (bucket_label, _), size in self._sizes.items()
                if bucket_label == label
            )
            for label in (0, 1)
        )
        self.counts = ClassCounts(*totals)

    def cut(self, sizes: Sequence[ClassCounts]) -> str:
        """Build SQL for a row's split index, dividing the hash order into consecutive ranges of the given sizes."""
        ranks = [
            list(accumulate(size[label] for size in sizes[:-1])) for label in (0, 1)
        ]
        hashes = self._hashes_at(
            [(label, rank) for label in (0, 1) for rank in ranks[label] if rank]
        )
        negative_expr, positive_expr = (
            " + ".join(
                f"int({self._hash} > {hashes[label, rank]})" if rank else "1"
                for rank in ranks[label]
            )
            for label in (0, 1)
        )
        return f"if(label = 1, {positive_expr}, {negative_expr})"

    def _hashes_at(
        self, targets: Sequence[tuple[int, int]]
    ) -> dict[tuple[int, int], int]:
        """Find the hash at each (label, rank). Subdivide the target buckets until they are small, then sort only those."""
        if not targets:
            return {}
        prefix_bits, sizes = _BITS_PER_STEP, self._sizes
        positions = [
            _BucketRank(label, 0, rank).narrowed(-(1 << prefix_bits) // 2, sizes)
            for label, rank in targets
        ]
        while (
            prefix_bits < 64
            and max(sizes[position.label, position.bucket] for position in positions)
            > MAX_SORTED_ROWS
        ):
            sizes = self._bucket_sizes(
                self._rows_around(positions, prefix_bits), prefix_bits + _BITS_PER_STEP
            )
            positions = [
                position.narrowed(position.bucket << _BITS_PER_STEP, sizes)
                for position in positions
            ]
            prefix_bits += _BITS_PER_STEP
        ranked_df = self._rows_around(positions, prefix_bits).selectExpr(
            "label",
            "bucket",
            "row_number() OVER (PARTITION BY label, bucket ORDER BY hash) AS rank",
            "hash",
        )
        target_predicate = " OR ".join(
            "(label = {} AND bucket = {} AND rank = {})".format(*position)
            for position in positions
        )
        hash_by_position = {
            _BucketRank(*row[:3]): row.hash
            for row in ranked_df.filter(target_predicate).collect()
        }
        return {
            target: hash_by_position[position]
            for target, position in zip(targets, positions)
        }

    def _rows_around(
        self, positions: Iterable[_BucketRank], prefix_bits: int
    ) -> DataFrame:
        bucket_predicate = " OR ".join(
            f"(label = {position.label} AND bucket = {position.bucket})"
            for position in positions
        )
        return self._hashed.selectExpr(
            "*", f"shiftright(hash, {64 - prefix_bits}) AS bucket"
        ).filter(bucket_predicate)

    @staticmethod
    def _bucket_sizes(rows: DataFrame, prefix_bits: int) -> dict[tuple[int, int], int]:
        buckets = rows.selectExpr(
            "label", f"shiftright(hash, {64 - prefix_bits}) AS bucket"
        ).groupBy("label", "bucket")
        return {
            (label, bucket): size for label, bucket, size in buckets.count().collect()
        }
