"""Upsert the latest version of each pull request from streaming sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import PULL_REQUEST_KEY, PULL_REQUEST_VERSION
from comeback.functions.columns import parse_expressions, quoted
from comeback.operators.versions import SOURCE_INDEX_COLUMN, union_sources
from comeback.sources.keyed_table import KeyedTable
from comeback.sources.tables import read_stream
from comeback.streaming.running import run, skip_committed_batches
from comeback.workspace import checkpoint

# Bodies account for most of the data and no feature uses them, so they are excluded from the state by default.
CURRENT_COLUMNS = (
    "user_id",
    "created_at",
    "merged_at",
    "author_association",
    "title",
    "updated_at",
)


def upsert_deliveries(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    columns: Sequence[str] = CURRENT_COLUMNS,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the latest version and delivery count for each ID in the `pull_requests` table.

    Version ties are resolved in favour of the source listed later. Spark's state store holds one row per ID,
    and each batch writes only the IDs it updated.
    """
    table = KeyedTable(spark, f"{output}/pull_requests", PULL_REQUEST_KEY)
    version_sql = ", ".join([*PULL_REQUEST_VERSION, SOURCE_INDEX_COLUMN])
    latest_records = (
        union_sources(
            [read_stream(spark, source, files_per_batch) for source in sources]
        )
        .groupBy(*PULL_REQUEST_KEY)
        .agg(
            *parse_expressions(
                f"max_by(struct({', '.join(map(quoted, columns))}), struct({version_sql})) AS newest",
                "count(*) AS n_deliveries",
            )
        )
        .select(*PULL_REQUEST_KEY, "newest.*", "n_deliveries")
    )
    write_batch = skip_committed_batches(
        table, lambda batch, batch_id: table.merge(checkpoint(batch), version=batch_id)
    )
    run(
        latest_records.writeStream.outputMode("update").foreachBatch(write_batch),
        output,
        follow,
    )
    return table.read()
