"""Read job inputs in the formats produced by upstream jobs and external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.domains import (
    CONTRIBUTOR,
    DATASET_TYPES,
    EXPORTED_PULL_REQUESTS,
    N_OBSERVED,
    PULL_REQUESTS,
)
from comeback.functions.columns import quoted, require_columns
from comeback.functions.numbers import parse_id
from comeback.functions.text_types import cast_to_inferred_types
from comeback.operators.activity import ActivityLog
from comeback.sources.csv_tables import read_csv


def read_csv_or_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV with string columns if the location ends in `.csv`; otherwise read Parquet."""
    return (
        read_csv(spark, location) if _is_csv(location) else spark.read.parquet(location)
    )


def read_with_inferred_types(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV or Parquet, casting each CSV column to the narrowest type that fits all of its values."""
    df = read_csv_or_parquet(spark, location)
    return cast_to_inferred_types(df) if _is_csv(location) else df


def read_activity_log(spark: SparkSession, location: str) -> ActivityLog:
    """Read a table of timestamped pull requests, such as the cleaned raw table, as an activity log."""
    df = spark.read.parquet(location)
    if CONTRIBUTOR not in df.columns:
        df = df.withColumnRenamed("user.id", CONTRIBUTOR)
    string_id_columns = [
        name
        for name, data_type in df.dtypes
        if name in ("id", CONTRIBUTOR) and data_type == "string"
    ]
    df = df.withColumns({name: F.expr(parse_id(name)) for name in string_id_columns})
    return ActivityLog(
        df, PULL_REQUESTS if "fetched_at" in df.columns else EXPORTED_PULL_REQUESTS
    )


def read_dataset(
    spark: SparkSession, location: str, labelled: bool = True
) -> DataFrame:
    """Read a CSV or Parquet table with one row per contributor and cast it to the labelled dataset's types.

    Column names are lowercased and dots are replaced with underscores. `n_obs_prs` is optional.
    """
    raw_df = read_csv_or_parquet(spark, location)
    df = raw_df.toDF(*(name.lower().replace(".", "_") for name in raw_df.columns))
    optional_columns = {N_OBSERVED} if labelled else {N_OBSERVED, "label"}
    require_columns(
        df,
        [name for name in DATASET_TYPES if name not in optional_columns],
        "The dataset",
    )
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(name)} AS {DATASET_TYPES[name]}) AS {name}"
                if name in DATASET_TYPES
                else quoted(name)
            )
            for name in df.columns
        )
    )


def _is_csv(location: str) -> bool:
    return location.rstrip("/").endswith(".csv")
