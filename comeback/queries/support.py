"""Shared query helpers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import PULL_REQUESTS
from comeback.errors import TooFewRows
from comeback.ml.encoding import preprocess
from comeback.operators.activity import ActivityLog
from comeback.sources.tables import (
    read_table,
    create_local_dataframe,
    get_table_location,
)
from comeback.workspace import new_folder

# Source columns included in results that have one row per pull request.
DEFAULT_PASSTHROUGH_COLUMNS = ("id", "created_at")

Result = TypeVar("Result")


def run_job(
    job: Callable[..., Result],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    **settings,
) -> Result:
    """Run a job on the given tables in `data_dir`, using a new output directory."""
    sources = (get_table_location(data_dir, table) for table in tables)
    return job(spark, *sources, new_folder(spark, job.__name__), **settings)


def read_pull_request_log(
    spark: SparkSession, data_dir: str, *keeps: str
) -> ActivityLog:
    """Read the `pull_requests` table as an activity log, with `keeps` as passthrough columns."""
    return ActivityLog(
        read_table(spark, data_dir, "pull_requests"),
        replace(PULL_REQUESTS, keeps=keeps),
    )


def preprocessed(
    spark: SparkSession, data_dir: str, table: str = "contributor_cohort"
) -> DataFrame:
    """Read a contributor table and preprocess it for model input."""
    return preprocess(read_table(spark, data_dir, table))


def training_query(schema: str):
    """Decorate a training query to return the columns in `schema`, with no rows if a class has too few samples."""

    def decorator(query: Callable[[SparkSession, str], DataFrame]):
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir).select(
                    *(column.split()[0] for column in schema.split(","))
                )
            except TooFewRows:
                return create_local_dataframe(spark, [], schema)

        return wrapper

    return decorator
