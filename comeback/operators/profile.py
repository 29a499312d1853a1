"""Table profiling and summary statistics, with one result row per input column.

Counts that need no grouping use a single wide aggregation. Exact distinct counts unpivot the table and
aggregate in two stages, so frequent values are combined before the shuffle and no whole column is held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from comeback.functions.columns import (
    rename_columns_by_position,
    array_literal,
    parse_expressions,
    quoted,
)
from comeback.functions.missing import SPARSE_PERCENT, missing_percent, present
from comeback.operators.distributions import (
    QUARTILES,
    compute_cumulative_counts,
    compute_histogram,
    quantile_sql,
)
from comeback.operators.skew import broadcast_if_small, sketch_group_column
from comeback.sources.tables import create_local_dataframe
from comeback.workspace import checkpoint

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILE_ACCURACY = 10_000

# Aggregate expressions over the output of `compute_cumulative_counts`.
_EXACT_STATISTICS = {
    "mean": "max(value_sum / n_total)",
    "std": "sqrt(try_divide(sum(n_rows * pow(value - value_sum / n_total, 2)), sum(n_rows) - 1))",
    "min_value": "min(value)",
    **{name: quantile_sql(probability) for name, probability in QUARTILES.items()},
    "max_value": "max(value)",
}


def count_non_missing(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and `n_present`, the non-missing counts per column. Supports streaming input."""
    count_exprs = ", ".join(f"count({expr})" for expr in _missing_to_null_exprs(df))
    return rename_columns_by_position(df).selectExpr(
        "count(*) AS n_rows", f"array({count_exprs}) AS n_present"
    )


def build_missing_report(
    counts: DataFrame, columns: Sequence[str], sparse_percent: float = SPARSE_PERCENT
) -> DataFrame:
    """Explode `count_non_missing` output to one row per column, flagging those that cleaning treats as sparse."""
    column_counts = counts.selectExpr(
        "posexplode(n_present) AS (column_index, n_present)", "n_rows"
    )
    return _add_column_names(column_counts, columns).selectExpr(
        "column_name",
        "n_rows",
        "n_rows - n_present AS n_missing",
        f"{missing_percent('n_missing', 'n_rows')} AS pct_missing",
        f"100 * n_missing > {sparse_percent} * n_rows AS is_sparse",
    )


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and non-missing count, along with the table's row count."""
    column_counts = count_non_missing(df).selectExpr(
        "posexplode(n_present) AS (column_index, n_present)", "n_rows"
    )
    return _add_column_names_and_types(column_counts, df).selectExpr(
        "column_index + 1 AS position",
        "column_name",
        "data_type",
        "n_present",
        "n_rows",
    )


def audit(df: DataFrame) -> DataFrame:
    """Return each column's type, missing count and exact distinct count, sorted by missing count descending."""
    grouped = _count_column_values(df).groupBy("column_index")
    column_counts = grouped.agg(
        *parse_expressions(
            "sum(if(value IS NULL, 0, n_rows)) AS n_present",
            "sum(if(value IS NULL, n_rows, 0)) AS n_missing",
            "count(value) AS n_unique",
        )
    )
    # The collected list is small because it has only one element per column.
    collected_df = _add_column_names_and_types(column_counts, df).selectExpr(
        "sort_array(collect_list(struct(n_present, column_name, data_type, n_missing, n_unique))) AS columns"
    )
    return collected_df.selectExpr("posexplode(columns) AS (place, column)").selectExpr(
        "column.column_name",
        "column.data_type",
        "column.n_present",
        "column.n_missing",
        f"{missing_percent('column.n_missing', 'column.n_present + column.n_missing')} AS pct_missing",
        "column.n_unique",
        "place + 1 AS position",
    )


def audit_table_approx(df: DataFrame) -> DataFrame:
    """Compute exact missing counts and HyperLogLog distinct counts in one scan that shuffles only sketches."""
    # Hash the values first because HLL sketches ignore empty strings.
    column_exprs = ", ".join(
        f"struct(count({expr}) AS n_present,"
        f" hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {HLL_PRECISION}) AS sketch)"
        for expr in _missing_to_null_exprs(df)
    )
    partial = rename_columns_by_position(df).groupBy(sketch_group_column())
    partial = partial.agg(
        *parse_expressions("count(*) AS n_rows", f"array({column_exprs}) AS columns")
    )
    sketches = partial.selectExpr(
        "posexplode(columns) AS (column_index, column)", "n_rows"
    )
    column_counts = (
        _add_placeholder_rows(sketches, df)
        .groupBy("column_index")
        .agg(
            *parse_expressions(
                "coalesce(sum(column.n_present), 0) AS n_present",
                "coalesce(sum(n_rows - column.n_present), 0) AS n_missing",
                "hll_sketch_estimate(hll_union_agg(column.sketch)) AS estimate",
            )
        )
    )
    return _add_column_names(column_counts, df.columns).selectExpr(
        "column_name",
        "n_present",
        "n_missing",
        "least(estimate, n_present) AS approx_unique",
    )


def describe_numeric(df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each numeric column.

    Exact quartiles are interpolated. Approximate quartiles need only a single scan and are actual column
    values with a relative rank error of at most 1 / `PERCENTILE_ACCURACY`.
    """
    numeric_df = _select_columns_by_type(df, numeric=True)
    values_df = _unpivot_columns(numeric_df, "double")
    if exact:
        values_df = compute_cumulative_counts(values_df, ["column_index"])
        statistics = {"n_values": "coalesce(sum(n_rows), 0)", **_EXACT_STATISTICS}
    else:
        quartiles_expr = f"percentile_approx(value, array{tuple(QUARTILES.values())}, {PERCENTILE_ACCURACY})"
        statistics = {"n_values": "count(value)", **_EXACT_STATISTICS}
        statistics |= {"mean": "avg(value)", "std": "stddev_samp(value)"}
        statistics |= {
            name: f"{quartiles_expr}[{index}]" for index, name in enumerate(QUARTILES)
        }
    grouped = _add_placeholder_rows(values_df, numeric_df).groupBy("column_index")
    stats_df = grouped.agg(
        *parse_expressions(*(f"{expr} AS {name}" for name, expr in statistics.items()))
    )
    return _add_column_names(stats_df, numeric_df.columns).select(
        "column_name", *statistics
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Compute the count, distinct count and mode of each non-numeric column. Ties resolve to the smallest string."""
    text_df = _select_columns_by_type(df, numeric=False)
    stats_df = (
        _count_column_values(text_df)
        .groupBy("column_index")
        .agg(
            *parse_expressions(
                "sum(if(value IS NULL, 0, n_rows)) AS n_values",
                "count(value) AS n_unique",
                "min(struct(-n_rows AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top",
            )
        )
    )
    return _add_column_names(stats_df, text_df.columns).selectExpr(
        "column_name",
        "n_values",
        "n_unique",
        "top.value AS top_value",
        "-top.rarity AS top_count",
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Union `describe_numeric` and `describe_text`, with nulls where a statistic does not apply."""
    return describe_numeric(df).unionByName(describe_text(df), allowMissingColumns=True)


def full_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, missing and distinct counts, and numeric statistics or mode."""
    value_counts = _add_column_names(
        _count_column_values(df).filter("value IS NOT NULL"), df.columns
    )
    column_types = create_local_dataframe(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return profile_from_value_counts(value_counts, column_types, df.count())


def profile_from_value_counts(
    value_counts: DataFrame, column_types: DataFrame, n_table_rows: int
) -> DataFrame:
    """Build the `full_profile` output from precomputed value counts, for any number of columns.

    `value_counts` holds `n_rows` per `column_name` and non-null string `value`, and `column_types` holds each
    column's `data_type`. Strings that parse to the same typed value, such as 7 and 7.0, count as one value.
    """
    normalized_expr = """CASE data_type WHEN 'bigint' THEN string(bigint(value)) WHEN 'double' THEN string(double(value) + 0D)
        WHEN 'boolean' THEN lower(value) ELSE value END AS value"""
    is_number_expr = r"data_type RLIKE r'^((tiny|small|big)?int|float|double|decimal)\b' AS is_number"
    grouped = value_counts.join(
        broadcast_if_small(column_types), "column_name"
    ).groupBy(*parse_expressions("column_name", is_number_expr, normalized_expr))
    counts = checkpoint(grouped.agg(F.sum("n_rows").alias("n_rows")))
    mode_expr = (
        "min(struct(-n_rows AS rarity, value)) FILTER (WHERE NOT is_number) AS top"
    )
    column_stats = counts.groupBy("column_name").agg(
        *parse_expressions("sum(n_rows) AS n", "count(*) AS n_distinct", mode_expr)
    )
    numeric_counts = counts.filter("is_number").withColumn(
        "value", F.col("value").cast("double")
    )
    numeric_stats = compute_cumulative_counts(
        numeric_counts, ["column_name"], "n_rows"
    ).groupBy("column_name")
    numeric_stats = numeric_stats.agg(
        *parse_expressions(
            *(f"{expr} AS {name}" for name, expr in _EXACT_STATISTICS.items())
        )
    )
    joined_df = column_types.join(column_stats, "column_name", "left").join(
        numeric_stats, "column_name", "left"
    )
    return joined_df.selectExpr(
        "column_name",
        "data_type",
        "coalesce(n, 0) AS n_values",
        f"{n_table_rows} - n_values AS n_missing",
        f"{missing_percent('n_missing', str(n_table_rows))} AS pct_missing",
        "coalesce(n_distinct, 0) AS n_unique",
        *_EXACT_STATISTICS,
        "top.value AS top_value",
        "-top.rarity AS top_count",
    )


def build_exploration_report(
    dataset: DataFrame,
    category_col: str,
    histogram_col: str,
    category_section: str = "category",
) -> DataFrame:
    """Build the exploration report for a labelled dataset, as rows of `section`, `item`, `stat` and `value`.

    The report contains the shape, numeric summary statistics, counts by label, by category and by both,
    and a histogram of `histogram_col`.
    """
    stat_cols = {
        "count": "n_values",
        "mean": "mean",
        "std": "std",
        "min": "min_value",
        "max": "max_value",
    }
    category_expr = f"string({quoted(category_col)})"
    stacked_df = dataset.selectExpr(f"""stack(3,
            'label', string(label), 'count',
            '{category_section}', {category_expr}, 'count',
            '{category_section}_label', {category_expr}, string(label)
        ) AS (section, item, stat)""").filter("item IS NOT NULL AND stat IS NOT NULL")
    sections = [
        _build_report_section(
            dataset.groupBy().count(),
            "shape",
            "'table'",
            {"rows": "count", "columns": len(dataset.columns)},
        ),
        _build_report_section(
            describe_numeric(dataset),
            "describe",
            "column_name",
            stat_cols | {q: q for q in QUARTILES},
        ),
        stacked_df.groupBy("section", "item", "stat").agg(
            *parse_expressions("double(count(*)) AS value")
        ),
        _build_report_section(
            compute_histogram(dataset, histogram_col),
            "histogram",
            "string(bin)",
            {"lower": "lower_edge", "upper": "upper_edge", "count": "n_rows"},
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_report_section(
    df: DataFrame, section: str, item_expr: str, stats: dict[str, str | int]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{stat}', double({value})" for stat, value in stats.items()
    )
    return df.selectExpr(
        f"'{section}' AS section",
        f"{item_expr} AS item",
        f"stack({len(stats)}, {stack_args}) AS (stat, value)",
    )


def _missing_to_null_exprs(df: DataFrame) -> list[str]:
    """Build expressions that convert missing values to null in each column of `rename_columns_by_position(df)`."""
    return [
        present(f"c{index}", data_type)
        for index, (_, data_type) in enumerate(df.dtypes)
    ]


def _select_columns_by_type(df: DataFrame, numeric: bool) -> DataFrame:
    selected_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) == numeric
    )
    return df.selectExpr(*map(quoted, selected_cols))


def _unpivot_columns(df: DataFrame, data_type: str) -> DataFrame:
    """Unpivot to one (`column_index`, `value`) row per cell."""
    cast_exprs = ", ".join(
        f"CAST({expr} AS {data_type})" for expr in _missing_to_null_exprs(df)
    )
    return rename_columns_by_position(df).selectExpr(
        f"posexplode(CAST(array({cast_exprs}) AS array<{data_type}>)) AS (column_index, value)"
    )


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count rows per column and string value as `n_rows`. Every column gets a null row, even if its count is 0."""
    counts = _add_placeholder_rows(
        _unpivot_columns(df, "string").groupBy("column_index", "value").count(), df
    )
    return counts.selectExpr("column_index", "value", "coalesce(count, 0) AS n_rows")


def _add_placeholder_rows(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add a row of nulls per column of `source_df`, so that the columns of an empty table are still reported."""
    placeholders = df.sparkSession.range(
        len(source_df.columns), numPartitions=1
    ).selectExpr("int(id) AS column_index")
    return df.unionByName(placeholders, allowMissingColumns=True)


def _add_column_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "column_name", F.get(array_literal(names, "array<string>"), "column_index")
    )


def _add_column_names_and_types(df: DataFrame, source_df: DataFrame) -> DataFrame:
    types = array_literal(
        (data_type for _, data_type in source_df.dtypes), "array<string>"
    )
    return _add_column_names(df, source_df.columns).withColumn(
        "data_type", F.get(types, "column_index")
    )
