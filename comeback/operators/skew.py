"""Data skew handling: prevent hot keys, such as bot accounts, from overloading a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import parse_expressions, quoted

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 25_000
MAX_HOT_KEYS = 5_000
MAX_BROADCAST_KEYS = 2_000_000
SKETCH_GROUPS = 64


def build_hot_key_predicate(frame: DataFrame, *key: str) -> str | None:
    """Return a SQL predicate that matches hot keys, or None if there are none.

    Sampling affects only the execution strategy, never the result. Keys outside the `MAX_HOT_KEYS` most
    frequent account for too small a share of the rows to cause skew.
    """
    return census(frame, [key])[1][0]


def census(
    frame: DataFrame, keys: Sequence[Sequence[str]], totals: Sequence[str] = ()
) -> tuple[tuple | None, list[str | None]]:
    """Compute global aggregates and detect hot keys in a single scan.

    Returns the values of the SQL aggregates in `totals` (None if the input is empty) and one predicate per
    entry in `keys`, as described in `build_hot_key_predicate`.
    """
    hash_exprs = [f"xxhash64({', '.join(map(quoted, key))})" for key in keys]
    # Every row belongs to the global group at index 0. Sampled rows also belong to one group per key.
    groups_expr = f"if(rand(0) < {SAMPLE_FRACTION}, array(0L, {', '.join(hash_exprs)}), array(0L))"
    exploded_df = frame.selectExpr("*", f"posexplode({groups_expr}) AS (_place, _hash)")
    counts = exploded_df.groupBy("_place", "_hash").agg(
        *parse_expressions("count(*) AS _n", *totals)
    )
    large_groups = counts.filter(
        f"_place = 0 OR _n >= {MIN_HOT_ROWS * SAMPLE_FRACTION}"
    )
    top_rows = large_groups.orderBy(F.expr("_place > 0"), F.desc("_n")).take(
        1 + len(keys) * MAX_HOT_KEYS
    )
    hot_hashes = (
        [str(row["_hash"]) for row in top_rows if row["_place"] == index]
        for index in range(1, len(keys) + 1)
    )
    predicates = [
        f"{hash_expr} IN ({', '.join(values)})" if values else None
        for hash_expr, values in zip(hash_exprs, hot_hashes)
    ]
    return (tuple(top_rows[0][3:]) if top_rows else None), predicates


def join_many_to_one(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join to a lookup table with one row per key. Hot keys use a broadcast join to avoid a shuffle."""
    return join_with_hot_keys(rows, lookup_df, key, build_hot_key_predicate(rows, key))


def join_with_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot_key_predicate: str | None
) -> DataFrame:
    """Join as in `join_many_to_one`, using a precomputed predicate from `build_hot_key_predicate`."""
    if hot_key_predicate is None:
        return rows.join(lookup_df, key)
    non_hot_df = rows.filter(f"NOT {hot_key_predicate}").join(lookup_df, key)
    return non_hot_df.unionByName(
        rows.filter(hot_key_predicate).join(
            F.broadcast(lookup_df.filter(hot_key_predicate)), key
        )
    )


def broadcast_if_small(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a narrow table of keys and broadcast it if it is small, to avoid shuffling the other side of a join.

    The count is skipped if `max_rows`, a known upper bound on the row count, is within the broadcast limit.
    """
    is_known_small = max_rows is not None and max_rows <= MAX_BROADCAST_KEYS
    return (
        F.broadcast(keys)
        if is_known_small or keys.count() <= MAX_BROADCAST_KEYS
        else keys
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in `keys`, which must be distinct but can be any size."""
    if keys.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), key, "left_semi")
    return join_many_to_one(rows, keys, key)


def find_frequent_keys(
    frame: DataFrame, key: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find keys that account for at least `min_share` of the non-null rows, in one pass with bounded memory.

    The count error is below `error * n_total` regardless of row order, and no key with a share below
    `min_share - error` is reported. Frequent-item sketches are merged in two stages, so that no task has to
    read the sketch of every input partition.
    """
    max_items_tracked = round(10 / error)
    threshold = min_share - error / 2
    # Merging requires at least one sketch, so add a null row in case the table is empty.
    keys = frame.selectExpr(f"{quoted(key)} AS key").filter("key IS NOT NULL")
    padded_df = keys.union(
        frame.sparkSession.range(1, numPartitions=1).selectExpr("NULL")
    )
    sketches = padded_df.groupBy(sketch_group_column()).agg(
        *parse_expressions(
            f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch",
            "count(key) AS n",
        )
    )
    return (
        sketches.selectExpr(
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            "sum(n) AS n_total",
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))", "n_total"
        )
        .filter(f"item IS NOT NULL AND count >= {threshold} * n_total")
        .selectExpr(f"item AS {quoted(key)}", "count AS approx_rows", "n_total")
    )


def sketch_group_column() -> Column:
    """Return a grouping column that distributes the merging of per-partition sketches across tasks."""
    return F.expr(f"spark_partition_id() % {SKETCH_GROUPS} AS _sketch_group")
