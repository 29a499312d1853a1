"""Deduplication, duplicate detection and snapshot comparison for versioned records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from comeback.functions.columns import parse_expressions, quoted
from comeback.operators.skew import filter_by_keys
from comeback.workspace import checkpoint

SOURCE_INDEX_COLUMN = "source_index"


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union tables or streams that have the same columns, tagging each row with its `source_index`."""
    tagged_sources = (
        source.selectExpr("*", f"{index} AS {SOURCE_INDEX_COLUMN}")
        for index, source in enumerate(sources)
    )
    return reduce(DataFrame.unionByName, tagged_sources)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Each map task shuffles only its latest row per key."""
    order_by = ", ".join(f"{quoted(name)} DESC" for name in version_cols)
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, key_cols))} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def drop_stale_records(
    batch_df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Keep batch rows that are new or at least as recent as the stored version. Keys must be unique.

    Adds `stored_version`, a struct holding the version being replaced, or null for a new key.
    """
    stored_versions = stored_df.selectExpr(
        *map(quoted, key_cols), f"{_struct_sql(version_cols)} AS stored_version"
    )
    joined_df = batch_df.join(stored_versions, list(key_cols), "left")
    return joined_df.filter(
        f"stored_version IS NULL OR {_struct_sql(version_cols)} >= stored_version"
    )


def summarise_duplicates(
    df: DataFrame,
    key: str,
    fetched_at_col: str,
    updated_at_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per duplicate key, with its occurrence counts and whether its `compare_cols` values conflict.

    Duplicates are rare, so they are identified by key alone before computing the expensive distinct counts.
    """
    duplicate_keys = df.groupBy(quoted(key)).count().filter("count > 1").drop("count")
    duplicates_df = filter_by_keys(df, checkpoint(duplicate_keys), key)
    return duplicates_df.groupBy(quoted(key)).agg(
        *parse_expressions(
            "count(*) AS n_rows",
            f"count(DISTINCT {quoted(fetched_at_col)}) AS n_fetches",
            f"count(DISTINCT {quoted(updated_at_col)}) AS n_versions",
            f"min({quoted(fetched_at_col)}) AS first_fetched_at",
            f"max({quoted(fetched_at_col)}) AS last_fetched_at",
            f"min({_struct_sql(compare_cols)}) != max({_struct_sql(compare_cols)}) AS has_conflict",
        )
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return every key in either snapshot with its new values and a `change_type`. Keys must be unique.

    `change_type` is 'inserted', 'deleted' (with null values), 'updated' if any column differs, or 'kept'.
    """
    row_struct = _struct_sql(new_df.columns)
    old_values_df = old_df.selectExpr(*map(quoted, key_cols), f"{row_struct} AS _old")
    return (
        new_df.selectExpr("*", f"{row_struct} AS _new")
        .join(old_values_df, list(key_cols), "full")
        .selectExpr(
            *map(quoted, new_df.columns),
            """CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'deleted'
                    WHEN _old != _new THEN 'updated' ELSE 'kept' END AS change_type""",
        )
    )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"
