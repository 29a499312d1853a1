from __future__ import annotations

import pytest

from comeback.operators import skew
from comeback.queries.activity import frequent_authors_approx
from comeback.sources.tables import read_table
from tests.helpers import assert_same_table, get_physical_plan


@pytest.fixture
def rows(spark):
    return spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS owner", "id"
    )


def test_hot_key_predicate_matches_only_frequent_keys(spark, rows, tiny_hot_keys):
    assert {
        row.owner
        for row in rows.filter(skew.build_hot_key_predicate(rows, "owner")).collect()
    } == {7, None}
    assert skew.build_hot_key_predicate(rows, "id") is None


def test_skew_join_matches_regular_join(spark, rows, tiny_hot_keys):
    owners_df = spark.range(300).selectExpr("id AS owner", "-id AS detail")
    joined_df = skew.join_many_to_one(rows, owners_df, "owner")
    assert "Union" in get_physical_plan(joined_df)
    assert_same_table(joined_df, rows.join(owners_df, "owner"))


@pytest.mark.parametrize("limit", [0, 1000])
def test_filter_by_keys_with_and_without_broadcast(spark, rows, monkeypatch, limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    keys_df = spark.range(50).toDF("owner")
    assert_same_table(
        skew.filter_by_keys(rows, keys_df, "owner"), rows.filter("owner < 50")
    )


def assert_frequent_keys_within_bounds(frequent_keys_df, source_df, key_column):
    exact_counts = dict(
        source_df.filter(f"{key_column} IS NOT NULL")
        .groupBy(key_column)
        .count()
        .collect()
    )
    total = sum(exact_counts.values())
    estimates = {row[key_column]: row for row in frequent_keys_df.collect()}
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for value, row in estimates.items():
        assert exact_counts[value] >= 0.004 * total
        assert abs(row.approx_rows - exact_counts[value]) <= 0.001 * total
        assert row.n_total == total


def test_finds_frequent_keys_when_long_tail_overflows_sketch(spark):
    key_expr = "CASE WHEN id < 1000 THEN -1 WHEN id < 1790 THEN -2 WHEN id % 50 = 0 THEN NULL ELSE id END AS owner"
    df = spark.range(200_000, numPartitions=2).selectExpr(key_expr)
    assert_frequent_keys_within_bounds(
        skew.find_frequent_keys(df, "owner"), df, "owner"
    )


def test_frequent_authors_are_within_error_bounds_on_sample_data(spark, data_dir):
    pull_requests_df = read_table(spark, data_dir, "pull_requests")
    assert_frequent_keys_within_bounds(
        frequent_authors_approx(spark, data_dir), pull_requests_df, "user_id"
    )
