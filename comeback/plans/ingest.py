"""Jobs that ingest crawled pages and CSV exports into flat tables, and export the activity log to CSV.

Each payload or file is parsed once and checkpointed to shared storage. The schema, table, quarantine and counts
are all derived from that checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from comeback.domains import ID_FIELDS, REQUIRED_FIELDS
from comeback.functions.columns import parse_expressions
from comeback.operators.flatten import (
    extract_overflow_fields,
    flatten,
    infer_union_schema,
)
from comeback.sources import csv_exports, pages
from comeback.sources.csv_tables import write_csv
from comeback.sources.documents import write_report
from comeback.sources.tables import write_table, write_tables
from comeback.workspace import run_concurrently


def collect_pages(
    spark: SparkSession, source: str, output: str, as_csv: bool = True
) -> DataFrame:
    """Flatten a crawl's saved JSON pages into one raw table, with a dot-separated column name for every key.

    Writes records to `raw.csv` (or `raw`, in Parquet), failed and malformed pages to `quarantine`, and counts
    to `report.json`. Retried pages and repeated records are not deduplicated. If the number of keys exceeds
    `spark.comeback.maxColumns`, the least frequent overflow into the long-format table `other_fields`.
    """
    return write_collected(
        pages.parse_once(pages.read_pages(spark, source)), output, as_csv
    )


def write_collected(
    parsed_pages: DataFrame, output: str, as_csv: bool = True
) -> DataFrame:
    """Write the outputs of `collect_pages` from already parsed pages."""
    spark = parsed_pages.sparkSession
    records = pages.explode_page_records(parsed_pages)

    def write_records() -> DataFrame:
        schema = infer_union_schema(records, REQUIRED_FIELDS)
        write_table(extract_overflow_fields(records, schema), f"{output}/other_fields")
        flattened = flatten(records, schema.struct)
        return (
            write_csv(flattened, f"{output}/raw.csv")
            if as_csv
            else write_table(flattened, f"{output}/raw")
        )

    def write_quarantine() -> None:
        observation = Observation()
        count_exprs = parse_expressions(
            "count(*) AS n_pages",
            "count(reason) AS n_quarantined_pages",
            "coalesce(sum(array_size(records)), 0) AS n_records",
        )
        write_table(
            pages.get_failed_pages(parsed_pages.observe(observation, *count_exprs)),
            f"{output}/quarantine",
        )
        write_report(spark, output, **observation.get)

    return run_concurrently(spark, [write_records, write_quarantine])[0]


def load_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV exports with differing headers into one table with the union of their columns.

    Writes the table to `loaded`. Malformed records and files missing a required column go to `quarantine`. If the
    number of columns exceeds `spark.comeback.maxColumns`, the least frequent overflow into the long-format table
    `other_fields`.
    """
    files = csv_exports.parse_and_checkpoint(
        csv_exports.read_exports(spark, source), REQUIRED_FIELDS
    )
    column_names = csv_exports.column_names(files, REQUIRED_FIELDS)
    return write_tables(
        output,
        loaded=csv_exports.union_records(files, column_names, ID_FIELDS),
        other_fields=csv_exports.extract_overflow_cells(files, column_names),
        quarantine=csv_exports.get_rejects(files),
    )["loaded"]


def export_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export a Parquet table to `export.csv` and return the data read back from it.

    The round trip is lossless, except that empty strings become null: both are written as an empty field.
    """
    return write_csv(
        spark.read.parquet(source), f"{output}/export.csv", keep_empty_text=False
    )
