"""Queries that train, compare, tune and explain models. Most return no rows if a class has fewer than 10 samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.domains import CONTRIBUTOR
from comeback.ml import experiments
from comeback.ml.logistic import BalancedLogistic
from comeback.ml.pipeline import split_for_training
from comeback.ml.tree_learners import BoostedTrees, RandomForest
from comeback.ml.validation import Candidate
from comeback.operators import cohort, metrics
from comeback.operators.splitting import DatasetSplit
from comeback.plans import scoring, signals, study, training
from comeback.queries.support import (
    preprocessed,
    read_pull_request_log,
    run_job,
    training_query,
)
from comeback.sources.tables import get_table_location
from comeback.workspace import checkpoint, new_folder

_PREDICTIONS_SCHEMA = (
    "user_id bigint, label int, split string, probability double, prediction int"
)
_OUTCOMES_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"
_BOOSTING_PARAMS_SCHEMA = "rate double, depth int, rounds int, k string"
_SEARCH_RESULTS_SCHEMA = f"mean_f1 double, std_f1 double, is_best boolean, {_OUTCOMES_SCHEMA}, test_f1 double"


def sweep_freeze_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic baseline's validation F1 for each candidate number of observed pull requests."""
    return run_job(training.sweep_freeze_point, spark, data_dir, "pull_requests")


@training_query(f"{_PREDICTIONS_SCHEMA}, test_f1 double")
def baseline_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset from the log, fit the baseline on the training and validation sets, and score the test set."""
    split = split_for_training(
        checkpoint(cohort.retention_dataset(read_pull_request_log(spark, data_dir)))
    )
    predictions_df = experiments.baseline_predictions(split, fit_on="final_train")
    test_f1 = (
        metrics.count_outcomes(predictions_df.filter("split = 'test'"))
        .selectExpr(metrics.F1)
        .first()[0]
    )
    return predictions_df.withColumn("test_f1", F.lit(test_f1))


@training_query("position int, term string, coefficient double, objective double")
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression on the full labelled dataset and return its coefficients."""
    return experiments.logistic_coefficients(preprocessed(spark, data_dir))


@training_query(_PREDICTIONS_SCHEMA)
def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression on the training set and score all contributors."""
    return experiments.holdout_predictions(
        _load_dataset_split(spark, data_dir), BalancedLogistic()
    )


@training_query(_PREDICTIONS_SCHEMA)
def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 fully grown trees on the training set and score all contributors."""
    return experiments.holdout_predictions(
        _load_dataset_split(spark, data_dir), RandomForest()
    )


@training_query(_PREDICTIONS_SCHEMA)
def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unweighted boosted trees for 100 rounds on the training set and score all contributors."""
    return experiments.holdout_predictions(
        _load_dataset_split(spark, data_dir), BoostedTrees()
    )


@training_query(f"{_PREDICTIONS_SCHEMA}, positive_weight double")
def boosted_trees_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced boosted trees on the training and validation sets and score all contributors."""
    split = _load_dataset_split(spark, data_dir)
    weight = split.sizes["final_train"].ratio
    predictions_df = experiments.holdout_predictions(
        split, BoostedTrees(positive_weight=weight), "final_train"
    )
    return predictions_df.withColumn("positive_weight", F.lit(weight))


@training_query(
    "n_rounds int, train_loss double, validation_loss double, baseline_loss double"
)
def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation log-loss over 200 boosting rounds, to help choose the number of rounds."""
    return experiments.loss_curve(
        _load_dataset_split(spark, data_dir),
        BoostedTrees(n_trees=200, depth=3, rate=0.1),
    )


@training_query(
    "variant string, label int, positive_weight double, support bigint, n_predicted bigint, n_correct bigint,"
    " precision double, recall double, f1 double"
)
def compare_class_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class test precision and recall for boosted trees with and without class weighting."""
    return experiments.compare_class_weighting(
        _load_dataset_split(spark, data_dir), BoostedTrees()
    )


@training_query(
    "user_id bigint, label int, fold int, selected_features string, probability double, prediction int,"
    " fold_f1 double, mean_f1 double, std_f1 double"
)
def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold logistic regression predictions, selecting the top four features per fold."""
    return experiments.cross_validate(
        preprocessed(spark, data_dir), Candidate(BalancedLogistic(), k=4)
    )


@training_query(
    f"model string, n_train bigint, n_test bigint, cv_mean_f1 double, cv_std_f1 double, {_OUTCOMES_SCHEMA},"
    " accuracy double, precision double, recall double, f1 double"
)
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, random forest and boosted trees on cross-validated F1 and test metrics."""
    return run_job(training.compare_models, spark, data_dir, "contributor_cohort")


@training_query(f"candidate int, c double, k string, {_SEARCH_RESULTS_SCHEMA}")
def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated F1 for 20 logistic regression configurations, with test metrics for the best."""
    return run_job(
        training.tune_model,
        spark,
        data_dir,
        "contributor_cohort",
        kind="logistic_regression",
    )


@training_query(
    f"candidate int, depth int, n_trees int, k string, {_SEARCH_RESULTS_SCHEMA}"
)
def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated F1 for 24 random forest configurations, with test metrics for the best."""
    return run_job(
        training.tune_model, spark, data_dir, "contributor_cohort", kind="random_forest"
    )


@training_query(f"candidate int, {_BOOSTING_PARAMS_SCHEMA}, {_SEARCH_RESULTS_SCHEMA}")
def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated F1 for 108 boosted tree configurations, with test metrics for the best."""
    return run_job(
        training.tune_model, spark, data_dir, "contributor_cohort", kind="boosted_trees"
    )


@training_query(
    f"{_PREDICTIONS_SCHEMA}, positive_weight double, {_BOOSTING_PARAMS_SCHEMA}"
)
def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate and save class-weighted boosted trees, and return predictions for all contributors."""
    return run_job(training.train_final_model, spark, data_dir, "contributor_cohort")


@training_query(
    "item string, precision double, recall double, f1 double, support bigint"
)
def final_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set classification report for tuned, unweighted boosted trees (the study's main result)."""
    predictions_df = run_job(
        training.train_final_model,
        spark,
        data_dir,
        "contributor_cohort",
        weighted=False,
    )
    return metrics.classification_report(
        metrics.count_outcomes(predictions_df.filter("split = 'test'"))
    )


@training_query(
    "user_id bigint, feature string, feature_value double, shap_value double, base_value double, log_odds double"
)
def explain_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees, write their explanation tables, and return SHAP values for the test set."""
    return run_job(scoring.train_and_explain, spark, data_dir, "contributor_cohort")


@training_query(
    "user_id bigint, probability_before double, probability_after double, prediction int"
)
def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and score new contributors before and after a save/load round trip."""
    output_dir = new_folder(spark, "saved_model")
    model = training.train_on_all_rows(
        spark, get_table_location(data_dir, "contributor_cohort"), output_dir
    )
    before_df = model.transform(preprocessed(spark, data_dir, "new_contributors"))
    after_df = scoring.score_with_model(
        spark,
        get_table_location(data_dir, "new_contributors"),
        f"{output_dir}/model",
        output_dir,
    )
    return before_df.selectExpr(CONTRIBUTOR, "probability AS probability_before").join(
        after_df.withColumnRenamed("probability", "probability_after"), CONTRIBUTOR
    )


def run_full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from saved pages to model explanations, and return each author's prediction."""
    return run_job(study.run_study, spark, data_dir, "pr_pages")


def cross_repository_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each repository's contributors using a baseline trained with that repository held out."""
    return run_job(signals.study_across_repositories, spark, data_dir, "pr_raw")


def text_signal_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's text features and their baseline scores with and without those features."""
    return run_job(signals.study_text_signal, spark, data_dir, "pull_requests")


def screen_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each unused raw column, aggregated over an author's early pull requests, relates to retention."""
    return run_job(signals.screen_features, spark, data_dir, "pr_raw")


def _load_dataset_split(spark: SparkSession, data_dir: str) -> DatasetSplit:
    return split_for_training(preprocessed(spark, data_dir))
