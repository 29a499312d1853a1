"""Monitor missing values in a stream of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.missing import SPARSE_PERCENT
from comeback.operators.profile import count_non_missing, build_missing_report
from comeback.sources.keyed_table import KeyedTable
from comeback.sources.tables import read_stream
from comeback.streaming.running import run, skip_committed_batches


def watch_missing_values(
    spark: SparkSession,
    source: str,
    output: str,
    sparse_percent: float = SPARSE_PERCENT,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each column's cumulative missing-value rate in the `audit` table, using one counter per column."""
    table = KeyedTable(spark, f"{output}/audit", ["column_name"], bucket="0")
    records = read_stream(spark, source, files_per_batch)

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        table.replace(
            build_missing_report(
                counts.filter("n_rows > 0"), records.columns, sparse_percent
            ),
            batch_id,
        )

    writer = count_non_missing(records).writeStream.outputMode("complete")
    run(writer.foreachBatch(skip_committed_batches(table, write_batch)), output, follow)
    return table.read()
