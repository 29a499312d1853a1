"""Contributor cohort queries, based on each author's first three pull requests and a 180-day outcome window."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.domains import ORDERS, PRODUCT_EVENTS, PULL_REQUESTS
from comeback.functions.times import whole_days_between
from comeback.operators import cohort, cohort_reports
from comeback.operators.activity import ActivityLog
from comeback.plans import datasets
from comeback.plans.refresh import refresh_dataset
from comeback.queries.support import (
    DEFAULT_PASSTHROUGH_COLUMNS,
    read_pull_request_log,
    run_job,
)
from comeback.sources.tables import (
    read_table,
    create_local_dataframe,
    get_table_location,
)
from comeback.workspace import new_folder

_OUTCOME_WINDOW_EXPRS = (
    "timestamp_micros(cutoff_micros) AS cutoff_date",
    "timestamp_micros(end_micros) AS outcome_end",
)


def retention_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return one labelled row of early-behaviour features per uncensored contributor."""
    return run_job(datasets.build_dataset, spark, data_dir, "pull_requests")


def build_dataset_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, audit and clean the raw CSV exports, then build the labelled dataset."""
    return run_job(datasets.build_dataset_from_exports, spark, data_dir, "pr_csv_files")


def retention_datasets_all_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the labelled datasets for 2, 3, 4, 5 and 10 observed pull requests."""
    return run_job(datasets.build_datasets, spark, data_dir, "pull_requests")


def refresh_retention_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the labelled dataset, refresh it from the re-crawl, and report inserted, updated and deleted rows."""
    output_dir = new_folder(spark, "refresh_dataset")
    refresh_dataset(spark, get_table_location(data_dir, "pull_requests"), output_dir)
    return refresh_dataset(
        spark, get_table_location(data_dir, "pr_updates"), output_dir
    )


def data_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's latest timestamp, which determines censoring, and its total and ignored row counts."""
    extent = astuple(read_pull_request_log(spark, data_dir).extent)
    extent_df = create_local_dataframe(
        spark, [extent], "horizon bigint, n_rows bigint, n_ignored_rows bigint"
    )
    return extent_df.withColumn("horizon", F.timestamp_micros("horizon"))


def eligible_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors who meet the minimum number of pull requests, with their counts."""
    return PULL_REQUESTS.rename(
        read_pull_request_log(spark, data_dir).eligible_entities(cohort.DEFAULT_N)
    )


def early_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for every author with at least three pull requests, including censored authors."""
    features_df = cohort.compute_early_features(
        read_pull_request_log(spark, data_dir)
    ).selectExpr(
        *("entity", "n_observed", *cohort.FEATURES),
        "timestamp_micros(first_micros) AS first_pr_date",
        "timestamp_micros(cutoff_micros) AS last_obs_pr_date",
    )
    return PULL_REQUESTS.rename(features_df)


def freeze_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible author's cutoff, outcome window end and censoring flag."""
    log = read_pull_request_log(spark, data_dir)
    outcomes_df = cohort.outcomes(log).withColumn(
        "horizon", F.timestamp_micros(F.lit(log.extent.horizon).cast("bigint"))
    )
    return PULL_REQUESTS.rename(
        outcomes_df.selectExpr(
            "entity", *_OUTCOME_WINDOW_EXPRS, "horizon", "is_censored"
        )
    )


def track_future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each uncensored author's pull requests after their third, flagging those that count as returns."""
    future_df = cohort.get_future_events(
        read_pull_request_log(spark, data_dir, *DEFAULT_PASSTHROUGH_COLUMNS)
    )
    return PULL_REQUESTS.rename(
        future_df.selectExpr(
            "entity", *DEFAULT_PASSTHROUGH_COLUMNS, *_OUTCOME_WINDOW_EXPRS, "is_return"
        )
    )


def events_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pull requests opened within their author's outcome window, which produce the positive labels."""
    returns_df = cohort.get_events_with_outcome_window(
        read_pull_request_log(spark, data_dir, *DEFAULT_PASSTHROUGH_COLUMNS)
    ).filter("is_return")
    return PULL_REQUESTS.rename(
        returns_df.selectExpr(
            "entity", *DEFAULT_PASSTHROUGH_COLUMNS, *_OUTCOME_WINDOW_EXPRS
        )
    )


def retained_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List retained authors (label 1) with the number of whole days from cutoff to first return."""
    retained_df = cohort.outcomes(read_pull_request_log(spark, data_dir)).filter(
        "label = 1"
    )
    days_to_return_expr = (
        f"{whole_days_between('cutoff_micros', 'next_micros')} AS days_to_return"
    )
    return PULL_REQUESTS.rename(retained_df.selectExpr("entity", days_to_return_expr))


def retention_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each uncensored author's retention label, return count and first return time."""
    return PULL_REQUESTS.rename(
        cohort.count_returns(read_pull_request_log(spark, data_dir))
    )


def point_in_time_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled dataset from merges known as of the cutoff, counting later merges separately."""
    log = read_pull_request_log(spark, data_dir, "merged_at")
    labelled_df = cohort.filter_uncensored(
        cohort.compute_point_in_time_outcomes(log, "merged_at")
    )
    columns = [
        "entity",
        "frac_success",
        "n_late_successes",
        "category",
        "avg_days_between",
        "days_to_reach_nth",
    ]
    return PULL_REQUESTS.rename(labelled_df.select(*columns, "label"))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate N, count the ineligible authors, the censored authors and the rest by class."""
    return PULL_REQUESTS.rename(
        cohort_reports.build_cohort_funnel(read_pull_request_log(spark, data_dir))
    )


def window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort size, censoring and retention rate for outcome windows of 30, 90, 180 and 365 days."""
    return cohort_reports.window_sensitivity(read_pull_request_log(spark, data_dir))


def retention_by_cutoff_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate by author association and by the month of the third pull request."""
    labelled_df = cohort.filter_uncensored(
        cohort.outcomes(read_pull_request_log(spark, data_dir))
    )
    return PULL_REQUESTS.rename(cohort_reports.retention_by_cutoff_month(labelled_df))


def retention_by_gap_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate in 20 bins of the log-transformed gap between early pull requests."""
    labelled_df = cohort.filter_uncensored(
        cohort.outcomes(read_pull_request_log(spark, data_dir))
    )
    return PULL_REQUESTS.rename(cohort_reports.retention_by_gap_bin(labelled_df))


def customer_retention_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retention dataset labelled by whether a customer reorders within 180 days of their third order."""
    return cohort.retention_dataset(
        ActivityLog(read_table(spark, data_dir, "orders"), ORDERS)
    ).drop("n_observed")


def event_retention_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retention dataset labelled by whether a user returns within 8 hours of their third product event."""
    log = ActivityLog(read_table(spark, data_dir, "events"), PRODUCT_EVENTS)
    return cohort.retention_dataset(log, window=timedelta(hours=8)).drop("n_observed")
