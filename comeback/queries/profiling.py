"""Queries that profile and clean the wide raw table and the labelled dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import AUTHOR_ASSOCIATION, AVG_DAYS_BETWEEN_PRS
from comeback.operators import cleaning, distributions, profile
from comeback.plans import datasets
from comeback.plans.cleaning import PROTECTED_COLUMNS, clean_table, parse_time_columns
from comeback.queries.support import run_job
from comeback.sources.tables import read_table, create_local_dataframe


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's size and each column's position, type and non-null count."""
    return profile.table_info(read_table(spark, data_dir, "pr_raw"))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's type, missing count and exact distinct count, by descending missing count."""
    return profile.audit(read_table(spark, data_dir, "pr_raw"))


def audit_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a low-cost audit of the raw table, with exact missing counts and approximate distinct counts."""
    return profile.audit_table_approx(read_table(spark, data_dir, "pr_raw"))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for numeric raw columns, and the mode for the others."""
    return profile.describe_all(read_table(spark, data_dir, "pr_raw"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for the labelled dataset."""
    return profile.describe_numeric(read_table(spark, data_dir, "contributor_cohort"))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles for the labelled dataset in a single scan."""
    return profile.describe_numeric(
        read_table(spark, data_dir, "contributor_cohort"), exact=False
    )


def grouped_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributors by author association and label, excluding missing associations."""
    return distributions.count_frequencies(
        read_table(spark, data_dir, "contributor_cohort"), AUTHOR_ASSOCIATION, "label"
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the mean gap with 20 equal-width bins, showing the skew that preprocessing removes."""
    return distributions.compute_histogram(
        read_table(spark, data_dir, "contributor_cohort"), AVG_DAYS_BETWEEN_PRS
    )


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled dataset's shape, statistics, frequencies and gap histogram."""
    return run_job(datasets.explore_dataset, spark, data_dir, "contributor_cohort")


def column_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name and content rules each raw column matches, and its drop reason, if any."""
    pruning_decisions = cleaning.judge_columns(
        read_table(spark, data_dir, "pr_raw"), PROTECTED_COLUMNS
    )
    return create_local_dataframe(spark, pruning_decisions, cleaning.VERDICT_SCHEMA)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw table's timestamp columns, and return each column's range and invalid value count."""
    return run_job(parse_time_columns, spark, data_dir, "pr_raw")


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table, and return its required columns along with the cleaned table's column count."""
    cleaned_df = run_job(clean_table, spark, data_dir, "pr_raw")
    return cleaned_df.selectExpr(
        *(
            "id",
            "user_id",
            "user_login",
            "created_at",
            "merged_at",
            "author_association",
            "title",
            "body",
        ),
        f"{len(cleaned_df.columns)} AS n_columns",
    )
