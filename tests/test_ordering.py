from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comeback.operators import distributions
from comeback.operators.ordering import (
    get_top_n_rows,
    max_before,
    nulls_last,
    sum_before,
    sum_overall,
    add_row_number,
    add_window_aggregates,
)
from comeback.sources.tables import create_local_dataframe
from tests.helpers import assert_same_table, day, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


def get_max_partition_fraction(df) -> float:
    partition_sizes = (
        df.where("position > 0")
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_window_aggregates_match_native_window_functions(spark):
    rng = random.Random(0)
    groups = ["hot"] * 4 + [None, None, "", "a", "${b}"]
    rows = [
        (rng.choice(groups), i, rng.choice([None, day(rng.random())]), rng.randrange(9))
        for i in range(900)
    ]
    df = create_local_dataframe(
        spark, rows, "`the.group` string, id int, time timestamp, size int"
    )
    preceding_window = "OVER (PARTITION BY `the.group` ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(size) {preceding_window}, 0) AS passed",
        f"max(time) {preceding_window} AS previous",
        "sum(size) OVER (PARTITION BY `the.group`) AS total",
    )
    aggregates = {
        "passed": sum_before("size"),
        "previous": max_before("time"),
        "total": sum_overall("size"),
    }
    assert_same_table(
        add_window_aggregates(df, ["time", "id"], ["the.group"], **aggregates),
        expected_df,
    )


def test_strings_are_ordered_by_code_point_with_nulls_last(spark):
    sorted_texts = ["", " a", "B", "a", "é", "￿", "🚀", None]
    df = create_local_dataframe(
        spark,
        [(text, i) for i in range(30) for text in sorted_texts[::-1]],
        "text string, id int",
    )
    actual = collect_sorted_rows(
        add_row_number(df, nulls_last("text", "id")), "position", "text"
    )
    assert actual == list(
        enumerate([text for text in sorted_texts for _ in range(30)], start=1)
    )


def test_skewed_key_is_split_across_partitions(spark):
    df = spark.range(6000).selectExpr("if(id % 2 = 0, -1, id) AS owner", "id")
    assert get_max_partition_fraction(add_row_number(df, ["id"], ["owner"])) < 0.15


def test_duplicate_rows_are_split_across_partitions(spark):
    numbered_df = add_row_number(
        spark.range(6000).selectExpr("if(id % 2 = 0, 3000, id) AS value"), ["value"]
    )
    assert collect_sorted_rows(numbered_df, "position", "value") == list(
        enumerate(sorted([3000] * 3000 + [*range(1, 6000, 2)]), 1)
    )
    assert get_max_partition_fraction(numbered_df) < 0.15


def test_add_row_number_handles_empty_dataframe(spark):
    assert add_row_number(spark.range(0), ["id"]).collect() == []


def test_get_top_n_rows_uses_take_ordered(spark):
    top_df = get_top_n_rows(spark.range(100), "id DESC", 3)
    assert collect_sorted_rows(top_df) == [(1, 99), (2, 98), (3, 97)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_quantiles_are_exact_and_interpolated(spark):
    rng = np.random.default_rng(0)
    groups = {
        "one": [5.0],
        "four": [1.0, 2, 3, 4],
        "ties": rng.integers(0, 3, 401),
        "spread": rng.normal(size=500),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("four", None)]
    df = create_local_dataframe(spark, rows, "name string, x double")
    for name, *actual in distributions.compute_exact_quantiles(
        df, "x", ["name"]
    ).collect():
        assert actual == pytest.approx(np.quantile(groups[name], [0.25, 0.5, 0.75]))


@pytest.mark.parametrize("values", [[0.0, 1, 1, 2.5, 9.99, 10, None], [3.0, 3.0]])
def test_histogram_keeps_empty_bins_and_last_bin_is_right_inclusive(spark, values):
    counts, edges = np.histogram(
        [value for value in values if value is not None], bins=20
    )
    actual = collect_sorted_rows(
        distributions.compute_histogram(
            create_local_dataframe(spark, zip(values), "x double"), "x"
        )
    )
    np.testing.assert_allclose(
        actual, list(zip(range(1, 21), edges, edges[1:], counts))
    )


def test_value_counts_break_ties_by_value_and_skip_null(spark):
    df = create_local_dataframe(
        spark, zip(["b", "a", "", "b", None, None, None]), "text string"
    )
    assert collect_sorted_rows(distributions.value_counts(df, "text")) == [
        ("", 1, 2),
        ("a", 1, 3),
        ("b", 2, 1),
    ]
