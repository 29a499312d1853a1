"""Queries for splitting, class weighting, feature encoding and feature selection on the labelled dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.domains import CONTRIBUTOR
from comeback.functions.columns import array_literal
from comeback.ml.encoding import FeatureEncoder, explode_features
from comeback.ml.selection import score_features
from comeback.operators import splitting
from comeback.plans import datasets, features
from comeback.queries.support import preprocessed, run_job
from comeback.sources.tables import (
    read_table,
    create_local_dataframe,
    get_table_location,
)

_COHORT_TABLE = "contributor_cohort"


def preprocess_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled dataset with the constant feature dropped and log1p applied to the gap."""
    return run_job(datasets.preprocess_dataset, spark, data_dir, _COHORT_TABLE)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact 80/10/10 split stratified by label, and return each contributor's assignment."""
    return run_job(features.split_dataset, spark, data_dir, _COHORT_TABLE).select(
        CONTRIBUTOR, "label", "split"
    )


def stable_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 80/10/10 split whose assignments stay stable when contributors are added."""
    return splitting.assign_stable_split(_read_labels(spark, data_dir), CONTRIBUTOR)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contributor to one of five folds, stratified by label."""
    return splitting.stratified_folds(_read_labels(spark, data_dir), CONTRIBUTOR)


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final training set, and return the class counts and ratio for that set and each split."""
    return run_job(features.unite_training_rows, spark, data_dir, _COHORT_TABLE)


def union_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the training and validation sets, used to fit the final model."""
    return splitting.stratified_split(
        read_table(spark, data_dir, _COHORT_TABLE), CONTRIBUTOR
    ).subset("final_train")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give both classes the same total weight."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.selectExpr(
        "*",
        f"{splitting.balanced_weight_sql(splitting.count_classes(labels_df))} AS weight",
    )


def one_hot_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new contributors' associations, using all zeros for categories not in the labelled dataset."""
    encoder = FeatureEncoder(numeric=()).fit(read_table(spark, data_dir, _COHORT_TABLE))
    exploded_df = explode_features(
        encoder.transform(read_table(spark, data_dir, "new_contributors"))
    )
    with_category_df = exploded_df.withColumn(
        "category",
        F.get(array_literal(encoder.categories, "array<string>"), "position"),
    )
    return with_category_df.selectExpr(
        CONTRIBUTOR, "position", "category", "int(feature_value) AS value"
    )


def one_hot_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both contributor tables, rejecting any with an unseen association, and report each table's status."""
    table_locations = {
        name: get_table_location(data_dir, name)
        for name in (_COHORT_TABLE, "new_contributors")
    }
    return run_job(
        features.encode_strictly, spark, data_dir, _COHORT_TABLE, tables=table_locations
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the models' feature matrix with feature names, and return it in long format."""
    exploded_df = explode_features(
        run_job(features.write_matrix, spark, data_dir, _COHORT_TABLE)
    )
    return exploded_df.select(
        CONTRIBUTOR, "position", "feature", "feature_value", "label"
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encoded feature's mutual information with the label, in nats."""
    cohort_df = preprocessed(spark, data_dir)
    encoder = FeatureEncoder().fit(cohort_df)
    scores = score_features(encoder.transform(cohort_df))
    return create_local_dataframe(
        spark,
        zip(scores, encoder.names, scores.values()),
        "position int, feature string, score double",
    )


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the features selected for k = 2, 3, 4 and all, and write the feature matrix for k = 4."""
    return run_job(features.select_features, spark, data_dir, _COHORT_TABLE)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, _COHORT_TABLE).select(CONTRIBUTOR, "label")
