"""Jobs that profile the typed values of any table or collection of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.columns import require_columns
from comeback.functions.text_types import cast_columns
from comeback.operators import distributions, profile
from comeback.operators.activity import history
from comeback.sources import csv_exports
from comeback.sources.inputs import read_with_inferred_types
from comeback.sources.tables import write_table, write_tables
from comeback.workspace import checkpoint


def profile_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each column's type, missing and distinct counts, and statistics or most frequent value to `profile`.

    The source is read as Parquet, or as CSV if its name ends in `.csv`. CSV types are inferred from all values.
    """
    return write_table(
        profile.full_profile(read_with_inferred_types(spark, source)),
        f"{output}/profile",
    )


def profile_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV exports of unknown schema into one table with inferred types, and profile every column.

    Writes `loaded`, `other_fields` and `quarantine` like `load-exports`, but does not reject files for missing
    columns. `profile` has one row per column name found in any header.
    """
    files = csv_exports.parse_and_checkpoint(csv_exports.read_exports(spark, source))
    value_counts = checkpoint(
        csv_exports.unpivot_records(files)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    inferred_types = checkpoint(
        csv_exports.infer_types(files, value_counts).select("column_name", "data_type")
    )
    column_names = csv_exports.column_names(files)
    column_types = dict(
        inferred_types.filter(F.col("column_name").isin(column_names)).collect()
    )
    tables = write_tables(
        output,
        loaded=cast_columns(
            csv_exports.union_records(files, column_names),
            ["bigint", *(column_types[name] for name in column_names)],
        ),
        other_fields=csv_exports.extract_overflow_cells(files, column_names),
        quarantine=csv_exports.get_rejects(files),
    )
    return write_table(
        profile.profile_from_value_counts(
            value_counts, inferred_types, tables["loaded"].count()
        ),
        f"{output}/profile",
    )


def count_values(
    spark: SparkSession, source: str, column: str, output: str
) -> DataFrame:
    """Write the frequency of each value in `column` to `value_counts`, most frequent first."""
    df = read_with_inferred_types(spark, source)
    require_columns(df, [column], "The table")
    return write_table(distributions.value_counts(df, column), f"{output}/value_counts")


def list_history(
    spark: SparkSession, source: str, output: str, login: str | None = None
) -> DataFrame:
    """Write a login's pull requests to `history` in chronological order. Defaults to the first login in sort order."""
    df = read_with_inferred_types(spark, source).withColumnsRenamed(
        {"user.login": "user_login", "position": "page_position"}
    )
    require_columns(
        df, ["user_login", "created_at", "id"], "The table of pull requests"
    )
    pull_requests = df.withColumn("user_login", F.col("user_login").cast("string"))
    return write_table(
        history(pull_requests, "user_login", ["created_at", "id"], login),
        f"{output}/history",
    )
