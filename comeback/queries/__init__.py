"""Named queries over a data directory.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. The directory contains one
`<table>.parquet` per table. Queries that run a full job write its outputs to a new directory under
`spark.checkpoint.dir`. Queries expressible in SQL have a DuckDB reference implementation in `sql/<name>.sql`,
and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from comeback.queries import (
    activity,
    cohorts,
    features,
    ingest,
    models,
    profiling,
    saved_models,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            profiling,
            activity,
            cohorts,
            features,
            models,
            saved_models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
