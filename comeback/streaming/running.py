"""Run streaming queries and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from comeback.sources.keyed_table import KeyedTable

BatchHandler = Callable[[DataFrame, int], None]


def run(writer: DataStreamWriter, output: str, follow: bool) -> None:
    """Resume from the checkpoint under `output` and process all available input. With `follow`, run until stopped."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    query = (writer if follow else writer.trigger(availableNow=True)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def skip_committed_batches(
    table: KeyedTable, write_batch: BatchHandler
) -> BatchHandler:
    """Make `write_batch` idempotent by skipping batches whose ID is already committed as a table version."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # The batch must still be evaluated, or an upstream state store would miss its updates.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    return handle_batch
