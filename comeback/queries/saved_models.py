"""Queries that apply, evaluate and explain the boosted models in the `model_trees` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import AUTHOR_ASSOCIATION, CONTRIBUTOR, PULL_REQUESTS
from comeback.functions.times import utc_date
from comeback.ml import explain, scoring
from comeback.ml.encoding import preprocess
from comeback.ml.trees import Ensemble, read_ensembles
from comeback.operators import cohort, metrics
from comeback.plans.scoring import (
    GAP_FEATURE,
    attribute_with_trees,
    score_with_trees,
    tune_threshold,
)
from comeback.queries.support import preprocessed, read_pull_request_log, run_job
from comeback.sources.tables import read_table, create_local_dataframe
from comeback.workspace import checkpoint


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new contributors with every saved model, then write and return the scores."""
    return run_job(score_with_trees, spark, data_dir, "new_contributors", "model_trees")


def rank_open_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors with an open outcome window by predicted retention probability, to prioritise mentoring."""
    censored_df = cohort.outcomes(read_pull_request_log(spark, data_dir)).filter(
        "is_censored"
    )
    scores_df = scoring.score(
        preprocess(PULL_REQUESTS.rename(censored_df)), _load_models(spark, data_dir)
    )
    ranked_df = scoring.rank_by_score(
        scores_df.select("model_name", CONTRIBUTOR, "probability", "log_odds"),
        CONTRIBUTOR,
    )
    return ranked_df.drop("log_odds")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on the labelled dataset."""
    counts_df, model_names_df = _count_cohort_outcomes(spark, data_dir)
    return metrics.confusion_matrix(
        metrics.sum_counts_by_group(counts_df, model_names_df)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    counts_df, model_names_df = _count_cohort_outcomes(spark, data_dir)
    return metrics.classification_report(
        metrics.sum_counts_by_group(counts_df, model_names_df)
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics overall and per author association, with the all-positive baseline F1."""
    counts_df, model_names_df = _count_cohort_outcomes(
        spark, data_dir, AUTHOR_ASSOCIATION
    )
    scopes_expr = f"stack(2, 'all', string(NULL), 'association', {AUTHOR_ASSOCIATION}) AS (scope, {AUTHOR_ASSOCIATION})"
    overall_df = model_names_df.selectExpr(
        "model_name", "'all' AS scope", f"string(NULL) AS {AUTHOR_ASSOCIATION}"
    )
    scoped_df = metrics.sum_counts_by_group(
        counts_df.selectExpr("model_name", scopes_expr, *metrics.OUTCOMES), overall_df
    )
    return metrics.add_binary_metrics(scoped_df).drop(*metrics.OUTCOMES)


def tune_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold, flagging the threshold with the highest F1."""
    return run_job(tune_threshold, spark, data_dir, "contributor_cohort", "model_trees")


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model against the observed outcomes in the activity log, by cutoff year."""
    labelled_df = cohort.filter_uncensored(
        cohort.outcomes(read_pull_request_log(spark, data_dir))
    )
    authors_df = PULL_REQUESTS.rename(
        labelled_df.selectExpr("*", f"year({utc_date('cutoff_micros')}) AS cutoff_year")
    )
    scores_df = scoring.score(preprocess(authors_df), _load_models(spark, data_dir))
    counts_df = metrics.count_outcomes(scores_df, ["model_name", "cutoff_year"])
    return metrics.add_binary_metrics(counts_df).select(
        *counts_df.columns, "f1", "all_positive_f1"
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SHAP value for each model, new contributor and feature."""
    return run_job(
        attribute_with_trees, spark, data_dir, "new_contributors", "model_trees"
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of each feature's SHAP values and their relationship to the feature value."""
    return explain.summary(checkpoint(_compute_attributions(spark, data_dir)))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by mean absolute SHAP value."""
    return explain.compute_feature_importance(_compute_attributions(spark, data_dir))


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHAP waterfall steps from each model's base value to each new contributor's score."""
    return explain.compute_waterfall(
        _compute_attributions(spark, data_dir), CONTRIBUTOR
    )


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP dependence data for the mean gap, with its most strongly interacting feature."""
    return explain.compute_dependence(
        _compute_attributions(spark, data_dir), CONTRIBUTOR, GAP_FEATURE
    )


def _load_models(spark: SparkSession, data_dir: str) -> dict[str, Ensemble]:
    return read_ensembles(read_table(spark, data_dir, "model_trees"))


def _count_cohort_outcomes(
    spark: SparkSession, data_dir: str, *by: str
) -> tuple[DataFrame, DataFrame]:
    """Return each model's confusion counts on the labelled dataset, and a DataFrame of model names."""
    models = _load_models(spark, data_dir)
    counts_df = metrics.count_outcomes(
        scoring.score(preprocessed(spark, data_dir), models), ["model_name", *by]
    )
    return counts_df, create_local_dataframe(spark, zip(models), "model_name string")


def _compute_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    shap_df = explain.explain_models(
        preprocessed(spark, data_dir, "new_contributors"), _load_models(spark, data_dir)
    )
    return shap_df.select("model_name", CONTRIBUTOR, "base_value", "contributions")
