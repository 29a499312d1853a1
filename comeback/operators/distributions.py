"""Frequencies, exact quantiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from comeback.functions.columns import parse_expressions, quoted
from comeback.functions.numbers import double
from comeback.operators.ordering import (
    sum_before,
    sum_overall,
    add_row_number,
    add_window_aggregates,
)
from comeback.workspace import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def count_frequencies(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows (`n_rows`) for each distinct combination of non-null values in `columns`."""
    quoted_columns = [quoted(name) for name in columns]
    non_null_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in quoted_columns)
    )
    return non_null_df.groupBy(*quoted_columns).agg(
        *parse_expressions("count(*) AS n_rows")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count a column's values and assign each a `position` by descending frequency, breaking ties by value."""
    return add_row_number(
        checkpoint(count_frequencies(df, column)), order=["-n_rows", quoted(column)]
    )


def compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], weight_sql: str = "1"
) -> DataFrame:
    """Return one row per group and distinct non-null `value`, with its count in `n_rows`.

    Within each group, `n_below` counts the smaller values, `n_total` counts all values, and `value_sum` is
    the sum of all values.
    """
    by_value = df.filter("value IS NOT NULL").groupBy(*map(quoted, by), "value")
    return add_window_aggregates(
        checkpoint(by_value.agg(*parse_expressions(f"sum({weight_sql}) AS n_rows"))),
        order=["value"],
        by=by,
        n_below=sum_before("n_rows"),
        n_total=sum_overall("n_rows"),
        value_sum=sum_overall("n_rows * value"),
    )


def quantile_sql(probability: float) -> str:
    """Build a SQL aggregate for an exact quantile over the output of `compute_cumulative_counts`.

    The quantile is linearly interpolated at the 0-based rank p * (n - 1).
    """
    rank = f"{double(probability)} * (n_total - 1)"
    lower = f"max(value) FILTER (WHERE n_below <= floor({rank}))"
    upper = f"max(value) FILTER (WHERE n_below <= ceil({rank}))"
    return f"{lower} + ({upper} - {lower}) * max({rank} % 1)"


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact quantiles of a column's non-null values in each group.

    Unlike Spark's `percentile`, this never holds all of a group's values in one task's memory.
    """
    return (
        compute_cumulative_counts(
            df.selectExpr(*map(quoted, by), f"double({quoted(column)}) AS value"), by
        )
        .groupBy(*map(quoted, by))
        .agg(
            *parse_expressions(
                *(f"{quantile_sql(p)} AS {name}" for name, p in probabilities.items())
            )
        )
    )


def compute_histogram(
    df: DataFrame,
    column: str,
    n_bins: int = 20,
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute a histogram of equal-width bins over a column's range, numbered from 1 and including empty bins.

    Only the last bin includes its upper edge, and a zero-width range is padded by 0.5 on each side.
    `sum_exprs` maps output column names to integer expressions to sum per bin; by default `n_rows` counts
    the rows. The edges are null if the column has no values other than null or NaN.
    """
    sum_exprs = sum_exprs or {"n_rows": "1"}
    values_df = df.selectExpr(
        f"double({quoted(column)}) AS _value",
        *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
    ).filter("NOT isnan(_value) AND _value IS NOT NULL")
    low, high = values_df.selectExpr("min(_value)", "max(_value)").first()
    margin = 0.5 if low == high else 0
    low, high = (
        ("double(NULL)",) * 2
        if low is None
        else (double(low - margin), double(high + margin))
    )

    range_width = f"({high} - {low})"
    binned_df = values_df.selectExpr(
        f"least(floor({n_bins} * (_value - {low}) / {range_width}) + 1, {n_bins})",
        *sum_exprs,
    )
    all_bins_df = df.sparkSession.range(1, n_bins + 1, numPartitions=1).selectExpr(
        "id", *(f"0L AS {name}" for name in sum_exprs)
    )
    totals_df = (
        all_bins_df.union(binned_df)
        .groupBy("id")
        .agg(*parse_expressions(*(f"sum({name}) AS {name}" for name in sum_exprs)))
    )
    return totals_df.selectExpr(
        "int(id) AS bin",
        f"{low} + {range_width} * (id - 1) / {n_bins} AS lower_edge",
        f"if(id = {n_bins}, {high}, {low} + {range_width} * id / {n_bins}) AS upper_edge",
        *sum_exprs,
    )
