"""Ingestion queries for crawled pages and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import ID_FIELDS, REQUIRED_FIELDS
from comeback.functions.columns import select_dotted_columns
from comeback.operators import flatten
from comeback.plans import ingest, profiling
from comeback.queries.support import run_job
from comeback.sources import csv_exports, pages
from comeback.sources.tables import get_table_location
from comeback.workspace import new_folder

_COLLECTED_FIELDS = (
    *(
        "id",
        "user.id",
        "user.login",
        "state",
        "created_at",
        "merged_at",
        "author_association",
        "title",
        "body",
    ),
    *("base.repo.name", "head.repo.license.key"),
)


def collect_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid pages into a raw CSV table, and return the main fields of each record."""
    parsed_df = pages.parse_once(
        pages.read_pages(spark, get_table_location(data_dir, "pr_pages"))
    )
    ingest.write_collected(parsed_df, new_folder(spark, "collect_pages"))
    field_exprs = (
        f"try_variant_get(record, '$.{name}', '{'bigint' if name in ID_FIELDS else 'string'}') {name.replace('.', '_')}"
        for name in _COLLECTED_FIELDS
    )
    n_labels_expr = (
        "array_size(try_variant_get(record, '$.labels', 'array<variant>')) AS n_labels"
    )
    return pages.explode_page_records(parsed_df).selectExpr(
        "page_id", "position", *field_exprs, n_labels_expr
    )


def crawl_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's crawl status and, if incomplete, the page to resume from."""
    return pages.find_restart_points(_read_parsed_pages(spark, data_dir))


def infer_page_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path in the crawled records, with its type and how often it is present, null and absent."""
    return flatten.profile_key_paths(
        pages.explode_page_records(_read_parsed_pages(spark, data_dir))
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each crawled record into dotted paths and values, including rare keys."""
    return flatten.extract_record_fields(
        pages.explode_page_records(_read_parsed_pages(spark, data_dir))
    )


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into one table, and return the required fields of each accepted record."""
    raw_df = run_job(ingest.load_exports, spark, data_dir, "pr_csv_files")
    column_types = {
        name: "bigint" if name in ID_FIELDS else "string" for name in REQUIRED_FIELDS
    }
    return select_dotted_columns(raw_df, {"file_id": "bigint"} | column_types)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per column name across the CSV exports, using all of its values."""
    files_df = csv_exports.read_exports(
        spark, get_table_location(data_dir, "pr_csv_files")
    )
    return csv_exports.infer_types(csv_exports.parse_and_checkpoint(files_df))


def profile_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports with inferred types, then audit and profile every typed column."""
    return run_job(profiling.profile_exports, spark, data_dir, "pr_csv_files")


def export_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity log as CSV, then read it back and return it."""
    return run_job(ingest.export_csv, spark, data_dir, "pull_requests")


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(
        pages.read_pages(spark, get_table_location(data_dir, "pr_pages"))
    )
