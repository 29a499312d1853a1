"""Flatten crawled pages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comeback.operators.flatten import flatten
from comeback.sources.pages import parse_pages
from comeback.sources.tables import read_stream
from comeback.streaming.running import run

# A stream cannot infer its schema from the full input, so the fields to extract are declared up front.
RECORD_SCHEMA = (
    "id bigint, user struct<id bigint, login string>, state string, created_at string, updated_at string,"
    " merged_at string, author_association string, title string, body string"
)


def collect_pages(
    spark: SparkSession,
    source: str,
    output: str,
    record_schema: str = RECORD_SCHEMA,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append records from valid pages to the `raw` table and quarantine failed pages with a `reason`.

    A single file sink writes both the `outcome=loaded` and `outcome=quarantined` partitions, so each page
    is parsed once and written to one partition with exactly-once semantics.
    """
    exploded = parse_pages(read_stream(spark, source, files_per_batch)).selectExpr(
        "page_id",
        "repo_id",
        "reason",
        "if(reason IS NULL, NULL, payload) AS payload",
        "posexplode_outer(records) AS (place, record)",
    )
    records = exploded.filter("place IS NOT NULL OR reason IS NOT NULL").selectExpr(
        "* EXCEPT (place)",
        "place + 1 AS position",
        "if(reason IS NULL, 'loaded', 'quarantined') AS outcome",
    )
    flattened = flatten(records, StructType.fromDDL(record_schema))
    run(
        flattened.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output}/raw"),
        output,
        follow,
    )
    stored = spark.read.schema(flattened.schema).parquet(f"{output}/raw")
    return stored.filter("outcome = 'loaded'").drop("outcome", "reason", "payload")
