"""Spark session setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column costs more than planning a typical query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A row can hold a whole page or file of several hundred kilobytes, so use smaller read batches.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Limit each entity to its first N events on the map side for any N, not just below 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Streaming state has one row per pull request, so store it on disk with RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "comeback", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and the shared directory are set through `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
