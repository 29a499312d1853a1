"""Batch scoring of contributors with saved boosted models. All models are applied in one scan, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.numbers import sigmoid
from comeback.ml.encoding import assemble_features_by_name
from comeback.ml.trees import Ensemble
from comeback.operators.ordering import add_row_number
from comeback.workspace import checkpoint


def apply_models(
    df: DataFrame,
    models: Mapping[str, Ensemble],
    result_fn: Callable[[Ensemble, Column], Column],
    result_schema: str,
) -> DataFrame:
    """Return one row per input row and `model_name`, expanding the `result_fn` struct into `result_schema` columns."""
    result_structs = (
        F.struct(
            F.lit(name), result_fn(model, assemble_features_by_name(df, model.names))
        )
        for name, model in models.items()
    )
    result_array = F.array(*result_structs).cast(
        f"array<struct<model_name string, _result struct<{result_schema}>>>"
    )
    return df.select("*", F.inline(result_array)).selectExpr(
        "* EXCEPT (_result)", "_result.*"
    )


def score(df: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Score preprocessed rows with each model, adding `model_name`, `log_odds`, `probability` and `prediction`."""
    log_odds_df = apply_models(
        df,
        models,
        lambda model, features: F.struct(model.total(features)),
        "log_odds double",
    )
    return log_odds_df.selectExpr(
        "*", f"{sigmoid('log_odds')} AS probability", "int(log_odds > 0) AS prediction"
    )


def rank_by_score(scores_df: DataFrame, key_col: str) -> DataFrame:
    """Add each row's per-model rank as `position`, by descending retention score with ties broken by `key_col`."""
    return add_row_number(
        checkpoint(scores_df), order=["-round(log_odds, 9)", key_col], by=["model_name"]
    )
