"""Row numbers and running aggregates that avoid sorting a large group in a single task.

A standard window sends a whole group to one task. Here, rows are first range-partitioned into slices of
roughly equal size using sampled boundaries. The window runs on each slice independently, and a small offset
table supplies the aggregates from other slices. Rows are shuffled once. The boundaries are literals in the
query plan, so task retries are deterministic.

The input is read several times: checkpoint it first unless it is little more than a scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from comeback.functions.columns import (
    with_non_inlined_column,
    parse_expressions,
    quoted,
)
from comeback.workspace import checkpoint

MIN_SLICE_ROWS = 8_000
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 2
SAMPLES_PER_SLICE = 64

_MICROSECOND_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed by merging partial results from each slice."""

    function: str
    value: str
    last_row: str

    def over(
        self, value: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> str:
        """Build the SQL window expression that aggregates `value`."""
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        frame_clause = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {self.last_row}"
        return f"{self.function}({value}) OVER ({partition_clause} ORDER BY {', '.join(order)} {frame_clause})"

    def combine(self, partial: str, offset: str) -> str:
        """Build SQL that merges a slice's partial result with the offset from the group's other slices."""
        if self.function == "max":
            return f"greatest({partial}, {offset})"
        if self.last_row == "UNBOUNDED FOLLOWING":
            return f"coalesce({offset}, {partial}, 0)"
        return f"coalesce({offset}, 0) + coalesce({partial}, 0)"


def sum_before(value: str) -> WindowAggregate:
    """Define a sum over the preceding rows in the group (0 for the first row)."""
    return WindowAggregate("sum", value, "1 PRECEDING")


def max_before(value: str) -> WindowAggregate:
    """Define a maximum over the preceding rows in the group (null for the first row)."""
    return WindowAggregate("max", value, "1 PRECEDING")


def sum_overall(value: str) -> WindowAggregate:
    """Define a sum over the whole group."""
    return WindowAggregate("sum", value, "UNBOUNDED FOLLOWING")


def nulls_last(*exprs: str) -> list[str]:
    """Build sort expressions for ascending order with nulls last."""
    return [sort_expr for expr in exprs for sort_expr in (f"({expr} IS NULL)", expr)]


def get_top_n_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows by a SQL `ORDER BY` list, with their `position`. Spark plans this as a top-k."""
    ranked_df = df.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS position", "*"
    )
    return ranked_df.filter(f"position <= {n}")


def add_row_number(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group. Tied rows get consecutive numbers."""
    numbered_df = add_window_aggregates(df, order, by, position=sum_before("1"))
    return numbered_df.withColumn("position", F.expr("position + 1"))


def add_window_aggregates(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate, partitioned by the `by` columns.

    `order` holds SQL expressions, each sorted ascending with nulls first. Negate a number to sort it descending.
    """
    columns = [quoted(name) for name in df.columns]
    group_cols = [quoted(name) for name in by]
    n_rows = df.count()
    boundaries = _sample_slice_boundaries(df, n_rows, group_cols, order)
    if boundaries.has_ties:
        # One sort key spans more than a slice. Add a tiebreaker ID and checkpoint to keep it stable across reads.
        df = checkpoint(df.withColumn("_copy", F.monotonically_increasing_id()))
        order = [*order, "_copy"]
        boundaries = _sample_slice_boundaries(df, n_rows, group_cols, order)

    sliced_df = _add_slice_index(df, _key(group_cols, order), boundaries)
    partition_cols = [*group_cols, "_slice"]
    window_exprs = (
        f"{agg.over(agg.value, partition_cols, order)} AS {name}"
        for name, agg in aggregates.items()
    )
    result = (
        sliced_df.repartitionById(boundaries.count + 1, "_slice")
        .selectExpr("*", *window_exprs)
        .alias("own")
    )
    if boundaries.count:
        offsets = _compute_slice_offsets(
            sliced_df, group_cols, boundaries, aggregates
        ).alias("carried")
        join_condition = " AND ".join(
            f"own.{name} <=> carried.{name}" for name in partition_cols
        )
        result = result.join(F.broadcast(offsets), F.expr(join_condition), "left")
    return result.selectExpr(
        *(f"own.{name} AS {name}" for name in columns),
        *(
            agg.combine(
                f"own.{name}", f"carried.{name}" if boundaries.count else "NULL"
            )
            + f" AS {name}"
            for name, agg in aggregates.items()
        ),
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The upper-bound sort keys of the slices, and the hashes of the groups that contain those keys."""

    keys_json: str = "[]"
    count: int = 0
    has_ties: bool = False
    group_hashes: Sequence[int] = ()


def _key(group_cols: Sequence[str], order: Sequence[str]) -> str:
    return (
        "struct("
        + ", ".join(
            f"{expr} AS k{index}" for index, expr in enumerate([*group_cols, *order])
        )
        + ")"
    )


def _group_hash_sql(group_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *group_cols])})"


def _sample_slice_boundaries(
    df: DataFrame, n_rows: int, group_cols: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(
        n_rows // MIN_SLICE_ROWS, SLICES_PER_PARTITION * n_partitions, MAX_SLICES
    )
    if n_slices < 2:
        return _SliceBoundaries()
    stride = min(SAMPLES_PER_SLICE, n_rows // n_slices)
    sample_df = df.sample(fraction=n_slices * stride / n_rows, seed=0)
    sorted_keys_expr = f"sort_array(collect_list(struct({_key(group_cols, order)} AS key, {_group_hash_sql(group_cols)} AS hash)))"
    boundaries_df = sample_df.selectExpr(
        f"filter({sorted_keys_expr}, (row, index) -> (index + 1) % {stride} = 0) AS cuts"
    )
    return _SliceBoundaries(
        *boundaries_df.select(
            F.to_json("cuts.key", _MICROSECOND_TIME_FORMATS),
            *parse_expressions(
                "size(cuts)",
                "size(filter(cuts, (cut, index) -> cut = get(cuts, index + 1))) > 0",
                "array_distinct(cuts.hash)",
            ),
        ).first()
    )


def _add_slice_index(
    df: DataFrame, key: str, boundaries: _SliceBoundaries
) -> DataFrame:
    """Add `_slice`, the number of boundaries below a row's key. The binary search is unrolled for codegen."""
    key_type = df.selectExpr(key).schema[0].dataType.toNullable()
    boundary_keys = F.from_json(
        F.lit(boundaries.keys_json), ArrayType(key_type), _MICROSECOND_TIME_FORMATS
    )
    search_df = df.withColumns(
        {"_key": F.expr(key).cast(key_type), "_cuts": boundary_keys, "_below": F.lit(0)}
    )
    for stride in (1 << bit for bit in reversed(range(boundaries.count.bit_length()))):
        step_expr = (
            f"_below + if(get(_cuts, _below + {stride - 1}) < _key, {stride}, 0)"
        )
        search_df = search_df.withColumn("_below", F.expr(step_expr))
    return with_non_inlined_column(search_df, "_slice", F.expr("_below")).drop(
        "_key", "_below", "_cuts"
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    boundaries: _SliceBoundaries,
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Compute per-slice offsets for groups that span multiple slices. Returns at most two rows per boundary."""
    boundary_groups_df = sliced_df.filter(
        f"{_group_hash_sql(group_cols)} IN ({', '.join(map(str, boundaries.group_hashes))})"
    )
    partials_df = boundary_groups_df.groupBy(*group_cols, "_slice").agg(
        *parse_expressions(
            *(
                f"{agg.function}({agg.value}) AS {name}"
                for name, agg in aggregates.items()
            )
        )
    )
    return partials_df.selectExpr(
        *group_cols,
        "_slice",
        *(
            f"{agg.over(name, group_cols, ['_slice'])} AS {name}"
            for name, agg in aggregates.items()
        ),
    )
