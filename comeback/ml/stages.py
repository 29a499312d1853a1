"""Shared utilities for ML pipeline stages.

Stages exchange `features`, an array of doubles whose names are stored in the column metadata. Training rows have
a 0/1 `label` and an optional `copies` column, the number of identical rows that each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import quoted
from comeback.functions.numbers import sigmoid
from comeback.workspace import checkpoint

PREDICTION_EXPR = "int(probability > 0.5D) AS prediction"


def declare_param(name: str, doc: str) -> Param:
    """Declare a class-level `Param` for a pipeline stage."""
    return Param(Params._dummy(), name, doc)


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for fitted transformers whose state is persisted as params."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `columns`, record the row counts in `copies`, and checkpoint the result.

    Early-behaviour features have low cardinality, so the result is small and training scans the full table only once.
    """
    counts_df = (
        with_copies(df)
        .groupBy(*map(quoted, columns))
        .agg(F.expr("sum(copies) AS copies"))
    )
    return checkpoint(counts_df)


def with_copies(df: DataFrame) -> DataFrame:
    """Add a `copies` column with the value 1 if it is missing."""
    return df if "copies" in df.columns else df.selectExpr("*", "1L AS copies")


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature names from the `features` column metadata."""
    return list(df.schema["features"].metadata["names"])


def with_features(
    df: DataFrame, features: Column, feature_names: Sequence[str]
) -> DataFrame:
    """Add or replace the `features` column, storing the feature names in its metadata."""
    return df.select(
        *(quoted(name) for name in df.columns if name != "features"),
        features.alias("features", metadata={"names": list(feature_names)}),
    )


def add_score_columns(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add `log_odds`, the `probability` of label 1 and the 0/1 `prediction`."""
    scored_df = df.withColumn("log_odds", log_odds)
    return scored_df.selectExpr(
        "*", f"{sigmoid('log_odds')} AS probability", PREDICTION_EXPR
    )


def arrow_to_matrix(features: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a 2D NumPy array."""
    values = features.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(features), len(values) // len(features))


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a 2D NumPy array to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
