"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.functions.columns import quoted
from comeback.workspace import run_concurrently

MAX_REPARTITION_BYTES = 256 << 20


def get_table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return spark.read.parquet(get_table_location(data_dir, name))


def read_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, using the schema of the existing files."""
    reader = spark.readStream.schema(spark.read.parquet(location).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Wrapping the name in a glob also supports single files.
    parent, name = posixpath.split(location.rstrip("/"))
    # By default, Spark stops tracking and ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(
        posixpath.join(parent, f"{{{name}}}")
    )


def write_table(
    frame: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a table and read it back, so that downstream steps do not recompute it."""
    frame.write.option("partitionOverwriteMode", "static").parquet(
        location, "overwrite", list(partition_by)
    )
    stored = frame.sparkSession.read.schema(frame.schema).parquet(location)
    return stored.select(*map(quoted, frame.columns)) if partition_by else stored


def write_tables(output: str, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each under its name in `output`, and read them back."""
    spark = next(iter(frames.values())).sparkSession
    writes = (
        partial(write_table, frame, f"{output}/{name}")
        for name, frame in frames.items()
    )
    return dict(zip(frames, run_concurrently(spark, writes)))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as settings, names or coefficients.

    The data is embedded in the query plan, so no Python worker is needed.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    An input is small if it is under `MAX_REPARTITION_BYTES` and has too few bytes to fill one file split each
    for half the cores. Larger inputs keep their existing partitioning.
    """
    spark = frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    sources = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return (
        frame.repartition(n_cores)
        if n_bytes < min(split_bytes * n_cores // 2, MAX_REPARTITION_BYTES)
        else frame
    )
