"""Queries on the rows of the activity log. Duplicate records are included unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import (
    AUTHOR_ASSOCIATION,
    CONTRIBUTOR,
    PULL_REQUESTS,
    TEXT_DEFAULTS,
)
from comeback.operators import distributions, ordering, skew, versions
from comeback.operators.activity import history
from comeback.operators.cleaning import fill_defaults
from comeback.operators.cohort import DEFAULT_N
from comeback.plans.refresh import upsert_crawl
from comeback.queries.support import DEFAULT_PASSTHROUGH_COLUMNS, read_pull_request_log
from comeback.sources.tables import read_table, get_table_location
from comeback.workspace import new_folder


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull requests per author association, most frequent first."""
    return distributions.value_counts(
        read_table(spark, data_dir, "pull_requests"), AUTHOR_ASSOCIATION
    )


def frequent_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for authors, including bots, that account for at least 0.5% of the log."""
    return skew.find_frequent_keys(
        read_table(spark, data_dir, "pull_requests"), CONTRIBUTOR
    )


def repeated_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated pull requests and whether their copies differ in a column that affects a feature."""
    feature_inputs = [CONTRIBUTOR, "created_at", "merged_at", AUTHOR_ASSOCIATION]
    return versions.summarise_duplicates(
        read_table(spark, data_dir, "pull_requests"),
        "id",
        "fetched_at",
        "updated_at",
        feature_inputs,
    )


def upsert_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log deduplicated by id, upsert the re-crawl and return the table with each row's `change_type`."""
    output = new_folder(spark, "upsert_crawl")
    upsert_crawl(spark, get_table_location(data_dir, "pull_requests"), output)
    return upsert_crawl(spark, get_table_location(data_dir, "pr_updates"), output)


def sort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the log, ordered by login and creation time with nulls last."""
    columns = ["user_login", "created_at", "id", "fetched_at"]
    log = read_table(spark, data_dir, "pull_requests").select(*columns)
    return ordering.add_row_number(log, ordering.nulls_last(*columns)).select(
        "position", *columns
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent rows as a preview of the log."""
    log = read_table(spark, data_dir, "pull_requests")
    latest_rows = ordering.get_top_n_rows(
        log, "created_at DESC NULLS LAST, id DESC, fetched_at DESC"
    )
    return latest_rows.select(
        "position", "id", "user_login", "created_at", "merged_at", "title"
    )


def contributor_history(
    spark: SparkSession, data_dir: str, login: str | None = None
) -> DataFrame:
    """Return a login's pull requests in chronological order. Defaults to the first login in sort order."""
    log = fill_defaults(read_table(spark, data_dir, "pull_requests"), TEXT_DEFAULTS)
    columns = ["user_login", "created_at", "merged_at", "title"]
    login_history = history(
        log.select(*columns, "id", "fetched_at"),
        "user_login",
        ["created_at", "id", "fetched_at"],
        login,
    )
    return login_history.select("position", *columns)


def event_ranks_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each author's pull requests and compute the whole days since the previous one."""
    ranked = read_pull_request_log(
        spark, data_dir, *DEFAULT_PASSTHROUGH_COLUMNS
    ).ranked()
    return PULL_REQUESTS.rename(
        ranked.selectExpr(
            "entity", "rank", *DEFAULT_PASSTHROUGH_COLUMNS, "days_since_previous"
        )
    )


def split_observed_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """For authors with at least three pull requests, tag the first three as 'observed' and the rest as 'future'."""
    phases = read_pull_request_log(
        spark, data_dir, *DEFAULT_PASSTHROUGH_COLUMNS
    ).observed_and_future(DEFAULT_N)
    return PULL_REQUESTS.rename(
        phases.selectExpr("entity", *DEFAULT_PASSTHROUGH_COLUMNS, "phase", "n_events")
    )
