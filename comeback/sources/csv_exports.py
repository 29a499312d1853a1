"""Parse raw CSV exports with per-file headers, represented as one row per file.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting. Exports need
per-file schemas and strict quote handling, so two regular expressions split each file into records and
fields within the task that read it. Parsing requires no shuffle and runs entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.columns import (
    with_non_inlined_column,
    array_literal,
    parse_expressions,
    require_columns,
)
from comeback.functions.numbers import parse_id
from comeback.functions.text_types import infer_narrowest_type
from comeback.limits import MAX_COLUMNS
from comeback.sources.tables import repartition_if_small
from comeback.workspace import checkpoint

# Strings that export tools use to represent missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Quoting can only begin at the start of a field. Possessive quantifiers avoid stack overflows on long values.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = (
    rf"\G(?:\r?\n)*+(?!\z)({_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+)"
)
_CLOSED_FIELD_PATTERN = rf'\G({_OPEN_QUOTE_PATTERN}"[^,]*+|(?!")[^,]*+),'


def read_exports(spark: SparkSession, location: str) -> DataFrame:
    """Read `file_id`, `file_name` and `content` from files matching `*.csv` or from a Parquet table of exports."""
    if location.endswith(".csv"):
        return spark.read.text(location, wholetext=True).selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_name",
            "value AS content",
        )
    files = spark.read.parquet(location)
    require_columns(files, ["file_id", "file_name", "content"], "The table of exports")
    return repartition_if_small(files)


def parse_and_checkpoint(
    files: DataFrame, required_columns: Collection[str] = ()
) -> DataFrame:
    """Parse each file into `header`, `records` and a rejection `reason`, if any, and checkpoint the result.

    Each record holds its unquoted `fields`, preserving whitespace and line breaks. Blank lines are skipped.
    The raw `content` is retained only for rejected files, and the raw `text` only for malformed records.
    """
    record_sql = f"""transform(array({_fields("text")}), fields -> struct(
        fields, if(array_size(fields) = size(header), NULL, text) AS text
    ))[0]"""
    lines = with_non_inlined_column(
        files, "_lines", F.regexp_extract_all("content", F.lit(_RECORD_PATTERN))
    )
    validated = (
        with_non_inlined_column(lines, "header", F.expr(_fields("get(_lines, 0)")))
        .withColumn(
            "_absent",
            F.array_except(array_literal(required_columns, "array<string>"), "header"),
        )
        .selectExpr(
            "*",
            """CASE WHEN get(_lines, 0) IS NULL THEN 'blank file'
                    WHEN header IS NULL THEN 'unclosed quote in the header'
                    WHEN size(_absent) > 0 THEN 'missing columns: ' || array_join(_absent, ', ') END AS reason""",
        )
    )
    records_sql = f"if(reason IS NULL, transform(slice(_lines, 2, size(_lines)), text -> {record_sql}), NULL) AS records"
    content_sql = "if(reason IS NULL, NULL, content) AS content"
    return checkpoint(
        validated.selectExpr(
            "file_id", "file_name", "header", "reason", content_sql, records_sql
        )
    )


def get_rejects(files: DataFrame) -> DataFrame:
    """Return the files and records rejected by `parse_and_checkpoint`, with their reason and raw text.

    Rejected files have a null `record_no`.
    """
    columns = ["file_id", "file_name", "record_no", "reason", "text"]
    file_rows = files.selectExpr(
        "*", "int(NULL) AS record_no", "content AS text"
    ).select(*columns)
    return file_rows.union(_explode_records(files).select(*columns)).filter(
        "reason IS NOT NULL"
    )


def column_names(files: DataFrame, required_columns: Sequence[str] = ()) -> list[str]:
    """Return the required column names, followed by up to `MAX_COLUMNS` others in sorted order.

    Columns that appear in the most accepted files take priority.
    """
    counts = _explode_header_names(files).groupBy("column_name").count()
    most_common = counts.orderBy(F.desc("count"), "column_name").take(
        MAX_COLUMNS.of(files.sparkSession)
    )
    return [
        *required_columns,
        *sorted({row.column_name for row in most_common} - set(required_columns)),
    ]


def union_records(
    files: DataFrame, names: Sequence[str], id_columns: Collection[str] = ()
) -> DataFrame:
    """Union the valid records from `parse_and_checkpoint` into a table of `file_id` and the named columns.

    Columns are strings, except for `id_columns`, which are parsed as IDs and may be formatted as `123.0`.
    Duplicate header names resolve to their first occurrence. Names that would be ambiguous in Spark get a
    numeric suffix.
    """
    field_indices = F.expr(
        "transform(_names, name -> int(array_position(header, name)) - 1)"
    )
    indexed = with_non_inlined_column(
        files.withColumn("_names", array_literal(names, "array<string>")),
        "places",
        field_indices,
    )
    records = _explode_records(indexed.drop("_names")).filter("reason IS NULL")
    aligned_values = F.expr(
        f"transform(transform(places, place -> get(fields, place)), text -> {_normalise_null_sql('text')})"
    )
    columns = (
        parse_id(f"cells[{i}]") if name in id_columns else f"cells[{i}]"
        for i, name in enumerate(names)
    )
    df = with_non_inlined_column(records, "cells", aligned_values).selectExpr(
        "file_id", *columns
    )
    return df.toDF(*_disambiguate_names(["file_id", *names]))


def unpivot_records(files: DataFrame) -> DataFrame:
    """Unpivot valid records to `file_id`, `record_no`, `column_name` and `value`, dropping null values.

    Covers all columns, handling duplicate header names and null markers as `union_records` does.
    """
    deduplicated_names = F.expr(
        "transform(header, (name, place) -> if(array_position(header, name) = place + 1, name, NULL))"
    )
    return (
        _explode_records(with_non_inlined_column(files, "names", deduplicated_names))
        .filter("reason IS NULL")
        .selectExpr(
            "file_id",
            "record_no",
            "inline(arrays_zip(names, fields)) AS (column_name, field)",
        )
        .selectExpr("* EXCEPT (field)", f"{_normalise_null_sql('field')} AS value")
        .filter("column_name IS NOT NULL AND value IS NOT NULL")
    )


def extract_overflow_cells(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the columns not listed in `names`, skipping files that have no such columns."""
    known_columns = array_literal(names, "array<string>")
    overflow_files = files.filter(F.size(F.array_except("header", known_columns)) > 0)
    return unpivot_records(overflow_files).filter(
        ~F.array_contains(known_columns, F.col("column_name"))
    )


def infer_types(files: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Infer the narrowest `data_type` that fits each column's values across all files.

    Pass the distinct values from `unpivot_records` as `values` if already available; `n_values` then counts those.
    """
    headers = _explode_header_names(files).selectExpr(
        "column_name", "true AS is_header"
    )
    counts = parse_expressions(
        "count(is_header) AS n_files", "count(value) AS n_values"
    )
    return (
        headers.unionByName(
            unpivot_records(files) if values is None else values,
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(F.expr(f"{infer_narrowest_type('value')} AS data_type"), *counts)
    )


def _explode_header_names(files: DataFrame) -> DataFrame:
    return files.filter("reason IS NULL").selectExpr(
        "explode(array_distinct(header)) AS column_name"
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode accepted files into records with `record_no`, `fields` and, if rejected, `text` and `reason`."""
    exploded = files.selectExpr(
        "* EXCEPT (content, reason, records)",
        "posexplode(records) AS (_place, _record)",
    )
    return exploded.selectExpr(
        "* EXCEPT (_place, _record)",
        "_place + 1 AS record_no",
        "_record.*",
        """CASE WHEN _record.fields IS NULL THEN 'unclosed quote'
                WHEN size(_record.fields) != size(header)
                THEN concat(size(_record.fields), ' fields under a header of ', size(header)) END AS reason""",
    )


def _fields(record_sql: str) -> str:
    """Build SQL that splits a record into unquoted fields, or returns null if a quote is unclosed."""
    unquote_sql = r"""if(
        startswith(field, '"'),
        replace(regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', '$1'), '""', '"'),
        field
    )"""
    matches_sql = f"regexp_extract_all({record_sql} || ',', r'{_CLOSED_FIELD_PATTERN}')"
    is_full_match = f"size(found) > 0 AND octet_length(array_join(found, ',')) = octet_length({record_sql})"
    return f"transform(array({matches_sql}), found -> if({is_full_match}, transform(found, field -> {unquote_sql}), NULL))[0]"


def _normalise_null_sql(value_sql: str) -> str:
    return f"if({value_sql} IN {NULL_MARKERS}, NULL, {value_sql})"


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    seen, result = {""}, []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        result.append(candidate)
    return result
