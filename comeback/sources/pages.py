"""Read and parse responses crawled from a paginated JSON endpoint, represented as one row per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.columns import (
    with_non_inlined_column,
    parse_expressions,
    require_columns,
)
from comeback.sources.tables import repartition_if_small
from comeback.workspace import checkpoint

PAGE_COLUMNS = ("page_id", "repo_id", "page_no", "fetched_at", "http_status", "payload")


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read pages from a Parquet table of requests or from files matching `*.json`.

    Each JSON file is treated as one successful response. Its directory identifies the repository, and the
    last number in its name is the page number.
    """
    if location.endswith(".json"):
        return spark.read.text(location, wholetext=True).selectExpr(
            "xxhash64(_metadata.file_path) AS page_id",
            "xxhash64(regexp_replace(_metadata.file_path, '[^/]*$', '')) AS repo_id",
            r"try_cast(regexp_extract(_metadata.file_name, r'(\d+)\D*$') AS int) AS page_no",
            "_metadata.file_modification_time AS fetched_at",
            "200 AS http_status",
            "value AS payload",
        )
    pages = spark.read.parquet(location)
    require_columns(pages, PAGE_COLUMNS, "The table of pages")
    return repartition_if_small(pages)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `records`, an array of variants, to valid pages and a failure `reason` to the rest.

    A page is valid if its status is 200 and its payload is exactly one complete JSON array.
    """
    # Spark's JSON functions ignore anything after the first value. To detect trailing content, wrap the payload
    # in an array with its hash as a sentinel: the hash is the second element only if the payload is a single value.
    wrapped_sql = "if(http_status = 200, try_parse_json(concat('[', payload, ',', xxhash64(payload), ']')), NULL)"
    records_sql = """if(
        try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64(payload),
        try_variant_get(_wrapped, '$[0]', 'array<variant>'),
        NULL
    )"""
    parsed_pages = with_non_inlined_column(
        with_non_inlined_column(pages, "_wrapped", F.expr(wrapped_sql)),
        "records",
        F.expr(records_sql),
    )
    return parsed_pages.selectExpr(
        "* EXCEPT (_wrapped)",
        """CASE WHEN records IS NOT NULL THEN NULL
                WHEN http_status IS NULL THEN 'no response'
                WHEN http_status != 200 THEN concat('status ', http_status)
                WHEN coalesce(payload, '') = '' THEN 'empty payload'
                WHEN _wrapped IS NULL THEN 'malformed JSON'
                ELSE 'not one JSON array' END AS reason""",
    )


def parse_once(pages: DataFrame) -> DataFrame:
    """Run `parse_pages` and checkpoint the result for reuse. Only failed pages retain their payload."""
    return checkpoint(
        parse_pages(pages).withColumn(
            "payload", F.expr("if(reason IS NULL, NULL, payload)")
        )
    )


def explode_page_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into rows of `page_id`, 1-based `position` and the variant `record`."""
    exploded = parsed_pages.selectExpr(
        "page_id", "posexplode(records) AS (place, record)"
    )
    return exploded.selectExpr("page_id", "place + 1 AS position", "record")


def get_failed_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the failed pages with their original columns and failure `reason`."""
    return parsed_pages.filter("reason IS NOT NULL").drop("records")


def find_restart_points(parsed_pages: DataFrame) -> DataFrame:
    """Return whether each repository's crawl is complete up to an empty page and, if not, the page to resume from.

    Each page number uses its latest valid response. The first page without one is either page 1 or follows a
    requested page, so generating those candidates lets an aggregation find it without sorting the crawl.
    """
    candidates = parsed_pages.selectExpr(
        "repo_id",
        "struct(fetched_at, page_id) AS arrival",
        "array_size(records) AS length",
        "stack(3, bigint(page_no), true, page_no + 1L, false, 1L, false) AS (number, is_request)",
    )
    page_stats = candidates.groupBy("repo_id", "number").agg(
        *parse_expressions(
            "count_if(is_request) AS n_requests",
            "count_if(is_request AND length IS NULL) AS n_failed",
            "sum(length) FILTER (WHERE is_request) AS n_records",
            "max_by(length, arrival) FILTER (WHERE is_request AND length IS NOT NULL) AS length",
        )
    )
    crawl_stats = page_stats.groupBy("repo_id").agg(
        *parse_expressions(
            "sum(n_requests) AS n_requests",
            "sum(n_failed) AS n_failed",
            "coalesce(sum(n_records), 0) AS n_records",
            "min(number) FILTER (WHERE length IS NULL) AS first_missing",
            "min(number) FILTER (WHERE length = 0) AS first_empty",
        )
    )
    return crawl_stats.selectExpr(
        "* EXCEPT (first_missing, first_empty)",
        "coalesce(first_empty < first_missing, false) AS is_complete",
        "if(is_complete, NULL, int(first_missing)) AS next_page",
    )
