"""Experiments that fit models and return their results as DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.domains import N_OBSERVED, NUMERIC_FEATURES
from comeback.functions.columns import parse_expressions
from comeback.ml.classifier import Classifier
from comeback.ml.encoding import FeatureEncoder, preprocess
from comeback.ml.logistic import BalancedLogistic
from comeback.ml.pipeline import (
    MIN_ROWS_PER_LABEL,
    fit_pipeline,
    require_both_labels,
    selected_features,
)
from comeback.ml.stages import deduplicate_with_counts
from comeback.ml.tree_learners import BoostedTrees, compute_loss_by_round
from comeback.ml.validation import Candidate, CrossValidation, summarise_folds
from comeback.operators import cohort, metrics
from comeback.operators.activity import ActivityLog
from comeback.operators.splitting import DatasetSplit, count_classes, stratified_split
from comeback.sources.tables import create_local_dataframe
from comeback.workspace import checkpoint, run_concurrently

# With fewer rows per class, validation scores are too noisy to compare.
MIN_TRUSTED_ROWS = 100


def holdout_predictions(
    split: DatasetSplit,
    classifier: Classifier,
    fit_on: str = "train",
    encoder: FeatureEncoder | None = None,
) -> DataFrame:
    """Fit a model on the `fit_on` subset and score every row of the split."""
    return fit_pipeline(split.subset(fit_on), classifier, encoder=encoder).transform(
        split.rows
    )


def baseline_predictions(split: DatasetSplit, fit_on: str) -> DataFrame:
    """Return logistic regression predictions using all available features, with no extra preprocessing."""
    numeric_columns = [
        name for name in (N_OBSERVED, *NUMERIC_FEATURES) if name in split.rows.columns
    ]
    return holdout_predictions(
        split, BalancedLogistic(), fit_on, FeatureEncoder(numeric=numeric_columns)
    )


def sweep_freeze_point(
    activity_log: ActivityLog,
    ns: Sequence[int] = cohort.CANDIDATE_NS,
    window: timedelta = cohort.DEFAULT_WINDOW,
    min_trusted_rows: int = MIN_TRUSTED_ROWS,
    log_gap: bool = False,
) -> DataFrame:
    """Compute the cohort size and baseline validation F1 for each number of observed pull requests.

    The test set is not used. Scores are null for a cohort with too few rows in either class. With
    `log_gap`, the baseline uses the same preprocessing as the final models.
    """
    labelled_df = cohort.filter_uncensored(
        cohort.outcomes(activity_log, ns, window)
    ).select("n", *cohort.DATASET_COLUMNS)
    cohorts_df = checkpoint(activity_log.roles.rename(labelled_df))

    def evaluate_cohort(n: int) -> tuple:
        cohort_df = cohorts_df.filter(f"n = {n}")
        split = stratified_split(
            preprocess(cohort_df) if log_gap else cohort_df, activity_log.roles.entity
        )
        counts = split.counts
        confusion_counts = (None, None, None)
        if min(counts) >= MIN_ROWS_PER_LABEL:
            validation_df = baseline_predictions(split, fit_on="train").filter(
                "split = 'validation'"
            )
            confusion_counts = (
                metrics.count_outcomes(validation_df).select("tp", "fp", "fn").first()
            )
        is_trusted = min(counts) >= min_trusted_rows
        return (
            n,
            counts.total,
            counts.positive,
            counts.negative,
            is_trusted,
            split.sizes["validation"].total,
            *confusion_counts,
        )

    spark = cohorts_df.sparkSession
    return create_local_dataframe(
        spark,
        run_concurrently(spark, (partial(evaluate_cohort, n) for n in ns)),
        "n int, n_entities bigint, n_positive bigint, n_negative bigint, is_trusted boolean,"
        " n_validation bigint, tp bigint, fp bigint, fn bigint",
    ).selectExpr("*", f"if(tp IS NULL, NULL, {metrics.F1}) AS validation_score")


def logistic_coefficients(dataset: DataFrame, c: float = 1.0) -> DataFrame:
    """Fit on all rows and return each `term`'s coefficient (intercept at position -1) and the objective value."""
    encoder = FeatureEncoder()
    classifier = BalancedLogistic(c)
    deduplicated_df = deduplicate_with_counts(dataset, [*encoder.inputs, "label"])
    require_both_labels(count_classes(deduplicated_df, "copies"))
    encoder_model = encoder.fit(deduplicated_df)
    encoded_df = encoder_model.transform(deduplicated_df)
    model = classifier.fit(encoded_df)
    coefficients = [
        model.getOrDefault(model.intercept),
        *model.getOrDefault(model.coefficients),
    ]
    terms = zip(
        range(-1, len(encoder_model.names)),
        ["intercept", *encoder_model.names],
        coefficients,
    )
    coefficients_df = create_local_dataframe(
        dataset.sparkSession, terms, "position int, term string, coefficient double"
    )
    return coefficients_df.withColumn(
        "objective", F.lit(classifier.objective(model, encoded_df))
    )


def cross_validate(dataset: DataFrame, candidate: Candidate) -> DataFrame:
    """Return out-of-fold predictions for all rows, with the per-fold F1 and its mean and standard deviation."""
    require_both_labels(count_classes(dataset))
    predictions_df = checkpoint(
        CrossValidation(dataset).out_of_fold_predictions(candidate)
    )
    fold_scores_df = checkpoint(
        metrics.count_outcomes(predictions_df, ["fold"]).selectExpr(
            "fold", f"{metrics.F1} AS f1"
        )
    )
    summary_stats = summarise_folds(fold_scores_df, by=()).first().asDict()
    # Safe to broadcast: there is only one row per fold.
    scored_df = predictions_df.join(
        F.broadcast(fold_scores_df.withColumnRenamed("f1", "fold_f1")), "fold"
    )
    return scored_df.withColumns(
        {name: F.lit(value) for name, value in summary_stats.items()}
    )


def compare_class_weighting(split: DatasetSplit, booster: BoostedTrees) -> DataFrame:
    """Return per-class test metrics for a booster trained with and without balanced class weights."""
    train_df = deduplicate_with_counts(
        split.subset("final_train"), [*FeatureEncoder().inputs, "label"]
    )

    def evaluate_variant(variant: str, weight: float) -> DataFrame:
        model = fit_pipeline(train_df, replace(booster, positive_weight=weight))
        confusion_df = metrics.count_outcomes(model.transform(split.subset("test")))
        return confusion_df.select(
            F.lit(variant).alias("variant"), F.lit(weight).alias("positive_weight"), "*"
        )

    weights = {"unweighted": 1.0, "weighted": split.sizes["final_train"].ratio}
    variant_dfs = run_concurrently(
        split.rows.sparkSession,
        (partial(evaluate_variant, *variant) for variant in weights.items()),
    )
    return metrics.per_class_metrics(reduce(DataFrame.union, variant_dfs))


def loss_curve(split: DatasetSplit, booster: BoostedTrees) -> DataFrame:
    """Return training and validation log-loss per boosting round, with the class prior's loss as a baseline."""
    deduplicated_df = deduplicate_with_counts(
        split.subset("final_train"), ["split", *FeatureEncoder().inputs, "label"]
    )
    model = fit_pipeline(deduplicated_df.filter("split = 'train'"), booster)
    class_counts = split.sizes["train"]
    entropy = -sum(
        count / class_counts.total * math.log(count / class_counts.total)
        for count in class_counts
    )
    loss_exprs = (
        f"max(loss) FILTER (WHERE split = '{name}') AS {name}_loss"
        for name in ("train", "validation")
    )
    return (
        compute_loss_by_round(
            model.stages[-1], selected_features(model, deduplicated_df), by=["split"]
        )
        .groupBy("n_rounds")
        .agg(*parse_expressions(*loss_exprs), F.lit(entropy).alias("baseline_loss"))
    )
