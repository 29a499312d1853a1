"""Type inference for columns that were read as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from comeback.functions.columns import rename_columns_by_position, parse_expressions

# Candidate types and the regex their values must match, narrowest first.
TYPE_PATTERNS = {
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d+(\.\d+)?([eE][-+]?\d+)?",
    "boolean": r"(?i)(true|false)",
}


def infer_narrowest_type(column: str) -> str:
    """Build an aggregate that returns the first type in `TYPE_PATTERNS` matching all non-null values.

    Falls back to 'string' if no type matches, or 'empty' if there are no non-null values.
    """
    cases = " ".join(
        rf"WHEN every({column} RLIKE r'\A{regex}\z') THEN '{name}'"
        for name, regex in TYPE_PATTERNS.items()
    )
    return f"CASE WHEN count({column}) = 0 THEN 'empty' {cases} ELSE 'string' END"


def cast_columns(df: DataFrame, types: Sequence[str]) -> DataFrame:
    """Cast each column to its inferred type, leaving empty columns unchanged."""
    casts = (
        f"{name}(c{index})" if name in TYPE_PATTERNS else f"c{index}"
        for index, name in enumerate(types)
    )
    return rename_columns_by_position(df).selectExpr(*casts).toDF(*df.columns)


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values. Inference takes one pass."""
    cells_df = rename_columns_by_position(df).selectExpr(
        "posexplode(array(*)) AS (place, text)"
    )
    types = dict(
        cells_df.groupBy("place")
        .agg(*parse_expressions(infer_narrowest_type("text")))
        .collect()
    )
    return cast_columns(
        df, [types.get(index, "empty") for index in range(len(df.columns))]
    )
