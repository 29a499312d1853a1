"""Streaming queries that process all available input and then return the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.queries.support import run_job
from comeback.sources.tables import get_table_location
from comeback.streaming import audit, cohort, pages, upserts
from comeback.workspace import new_folder


def stream_collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten crawled pages into records as the pages arrive."""
    return run_job(pages.collect_pages, spark, data_dir, "pr_pages").selectExpr(
        *("page_id", "position", "repo_id", "id", "`user.id` AS user_id"),
        *("created_at", "merged_at", "author_association", "title"),
    )


def stream_upsert_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl and re-crawl, and return each pull request's latest version and delivery count."""
    sources = [
        get_table_location(data_dir, table) for table in ("pull_requests", "pr_updates")
    ]
    return upserts.upsert_deliveries(
        spark, sources, new_folder(spark, "upsert_deliveries")
    )


def stream_retention_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each eligible author's features and label, handling arbitrarily late pull requests."""
    return run_job(cohort.maintain_dataset, spark, data_dir, "pull_requests")


def stream_score_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each author's scores from the saved models, starting when their third pull request arrives."""
    return run_job(
        cohort.maintain_scores, spark, data_dir, "pull_requests", "model_trees"
    )


def stream_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each raw column's running missing rate, flagging columns that cleaning would consider too sparse."""
    return run_job(audit.watch_missing_values, spark, data_dir, "pr_raw")
