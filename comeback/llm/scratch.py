"""Intermediate tables in the shared directory, used to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from comeback.workspace import new_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so check page sizes frequently and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

Store = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet. The files are kept because a lazily evaluated result will read them."""
    return _write_and_reload(df, new_folder(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary directory, which is deleted on exit."""
    scratch_dir = new_folder(spark, purpose)
    table_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, freeing shuffle files without waiting for garbage collection."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
