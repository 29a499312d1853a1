"""SHAP attributions and the data for summary, importance, waterfall and dependence plots.

Attributions are stored as one row per model and entity, with `base_value` and an array of `contributions`,
so per-entity tables can be computed without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import (
    with_non_inlined_column,
    array_literal,
    parse_expressions,
)
from comeback.functions.numbers import correlation
from comeback.ml.scoring import apply_models
from comeback.ml.shapley import base_value, shapley_values
from comeback.ml.trees import Ensemble
from comeback.operators.distributions import QUARTILES, compute_exact_quantiles
from comeback.operators.ordering import sum_before, sum_overall, add_window_aggregates
from comeback.workspace import checkpoint

# Interaction strength is measured within buckets of consecutive rows: 10% of the rows each, capped at this size.
MAX_DEPENDENCE_RUN = 50

_ATTRIBUTION_SCHEMA = "base_value double, contributions array<struct<feature string, feature_value double, shap_value double>>"


def explain_models(df: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Compute each saved model's SHAP attributions for preprocessed rows, in log-odds."""
    return apply_models(df, models, _attribution_struct, _ATTRIBUTION_SCHEMA)


def explain_pipeline(df: DataFrame, model: PipelineModel, model_name: str) -> DataFrame:
    """Compute scores and SHAP attributions for a fitted pipeline whose last stage is a boosted tree model."""
    attribution = _attribution_struct(
        model.stages[-1].ensemble, F.col("features")
    ).cast(f"struct<{_ATTRIBUTION_SCHEMA}>")
    scored_df = model.transform(df).withColumns(
        {"model_name": F.lit(model_name), "_result": attribution}
    )
    return scored_df.selectExpr("* EXCEPT (_result)", "_result.*")


def _attribution_struct(model: Ensemble, features: Column) -> Column:
    feature_names = array_literal(model.names, "array<string>")
    return F.struct(
        F.lit(base_value(model)),
        F.arrays_zip(feature_names, features, shapley_values(model, features)),
    )


def explode_contributions(attributions_df: DataFrame) -> DataFrame:
    """Explode `contributions` into rows of `feature`, `feature_value` and `shap_value`."""
    return attributions_df.selectExpr(
        "* EXCEPT (contributions)", "inline(contributions)"
    )


def summary(attributions_df: DataFrame) -> DataFrame:
    """Summarise the distribution of each feature's SHAP values and their correlation with the feature value."""
    group_keys = ["model_name", "feature"]
    contributions_df = explode_contributions(attributions_df)
    stats_df = contributions_df.groupBy(*group_keys).agg(
        *parse_expressions(
            "count(*) AS n_rows",
            "avg(shap_value) AS mean_shap",
            "min(shap_value) AS min_shap",
            "max(shap_value) AS max_shap",
            f"{correlation('feature_value', 'shap_value')} AS correlation",
        )
    )
    return stats_df.join(
        compute_exact_quantiles(contributions_df, "shap_value", group_keys), group_keys
    ).select(
        *group_keys,
        "n_rows",
        "mean_shap",
        "min_shap",
        *QUARTILES,
        "max_shap",
        "correlation",
    )


def compute_feature_importance(attributions_df: DataFrame) -> DataFrame:
    """Compute each feature's mean absolute SHAP value and its rank (`position`) within the model."""
    grouped = explode_contributions(attributions_df).groupBy("model_name", "feature")
    return grouped.agg(F.expr("avg(abs(shap_value)) AS importance")).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC, feature) AS position",
    )


def compute_waterfall(attributions_df: DataFrame, entity_key: str) -> DataFrame:
    """Compute the steps from the base value to each entity's score, largest absolute SHAP value first."""
    sorted_steps_expr = """sort_array(transform(
        contributions, part -> struct(-round(abs(part.shap_value), 9), part.feature, part.shap_value)
    ))"""
    steps_df = with_non_inlined_column(
        attributions_df, "steps", F.expr(sorted_steps_expr)
    )
    return steps_df.selectExpr("*", "posexplode(steps) AS (place, part)").selectExpr(
        "model_name",
        entity_key,
        "place + 1 AS step",
        "part.feature",
        "part.shap_value",
        "aggregate(slice(steps.shap_value, 1, place), base_value, (total, value) -> total + value) AS start_value",
        "start_value + part.shap_value AS end_value",
    )


def compute_dependence(
    attributions_df: DataFrame, entity_key: str, feature: str
) -> DataFrame:
    """Return a feature's value and SHAP value per entity, along with its strongest interacting feature.

    Among entities with similar values of the feature, the remaining variation in its SHAP value comes from
    other features. `partner` is the one with the highest absolute correlation to that SHAP value, summed
    over buckets of such entities.
    """
    feature_index = F.array_position("contributions.feature", feature).cast("int") - 1
    feature_df = checkpoint(
        attributions_df.withColumn("place", feature_index)
        .filter("place >= 0")
        .selectExpr(
            "model_name",
            entity_key,
            "contributions[place].feature_value AS feature_value",
            "contributions[place].shap_value AS shap_value",
            "filter(contributions, (part, index) -> index != place) AS others",
        )
    )
    indexed_df = add_window_aggregates(
        feature_df,
        ["feature_value", entity_key],
        ["model_name"],
        index=sum_before("1"),
        n=sum_overall("1"),
    )
    top_interactions_df = (
        indexed_df.selectExpr(
            "model_name",
            "shap_value",
            f"index div greatest(1, least({MAX_DEPENDENCE_RUN}, n div 10)) AS run",
            "posexplode(others) AS (place, other)",
        )
        .groupBy("model_name", "place", "other.feature", "run")
        .agg(
            F.expr(
                f"coalesce(abs({correlation('other.feature_value', 'shap_value')}), 0D) AS strength"
            )
        )
        .groupBy("model_name", "place", "feature")
        .agg(F.expr("round(sum(strength), 6) AS strength"))
        .groupBy("model_name")
        .agg(F.expr("min(struct(-strength, feature, place)) AS best"))
    )
    # Safe to broadcast: there is only one row per model.
    return feature_df.join(
        F.broadcast(top_interactions_df), "model_name", "left"
    ).selectExpr(
        "* EXCEPT (others, best)",
        "best.feature AS partner",
        "get(others, best.place).feature_value AS partner_value",
    )
