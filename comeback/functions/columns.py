"""Helpers for safely handling column names and literals that contain arbitrary characters."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.errors import SchemaError


def quoted(name: str) -> str:
    """Quote an identifier so that a name like `user.id` resolves to a column rather than a struct field."""
    return "`" + name.replace("`", "``") + "`"


def parse_expressions(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for `agg` and other methods that have no `selectExpr` equivalent."""
    return [F.expr(expression) for expression in expressions]


def array_literal(values: Iterable, data_type: str) -> Column:
    """Build an array literal of any length or depth, sent in one JVM call and constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to `c0`, `c1`, ..., so that generated SQL never contains untrusted names."""
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Fail fast if required columns are missing, raising a `SchemaError` that lists all of them."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"{description} lacks the columns {', '.join(missing)}")


def select_dotted_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast columns, replacing dots in their names with underscores. Missing columns are null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({quoted(name) if name in existing_columns else 'NULL'} AS {data_type})"
            f" AS {quoted(name.replace('.', '_'))}"
            for name, data_type in types.items()
        )
    )


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters cannot inline and re-evaluate it.

    Catalyst inlines projected expressions during predicate pushdown, but does not inline generator output.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
