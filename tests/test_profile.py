from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from comeback.operators import profile
from comeback.queries import profiling
from comeback.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan, collect_sorted_rows, run_reference_sql


@pytest.fixture
def table(spark):
    rows = [
        (1, 0.0, "é", True, None),
        (2, -0.0, "é", False, None),
        (3, float("nan"), "", None, None),
        (4, None, "NA", None, None),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "`user.id` bigint, size double, `it's` string, draft boolean, void string",
    )


def test_audit_counts_nan_as_missing_and_compares_strings_exactly(table):
    assert collect_sorted_rows(profile.audit(table)) == [
        ("draft", "boolean", 2, 2, 50.0, 2, 2),
        ("it's", "string", 4, 0, 0.0, 4, 4),
        ("size", "double", 2, 2, 50.0, 1, 3),
        ("user.id", "bigint", 4, 0, 0.0, 4, 5),
        ("void", "string", 0, 4, 100.0, 0, 1),
    ]
    assert "Expand" not in get_physical_plan(profile.audit(table))


def test_describe_all_reports_numeric_quartiles_and_non_numeric_mode(table):
    stats = {
        row[0]: row[1:] for row in collect_sorted_rows(profile.describe_all(table))
    }
    assert stats["user.id"] == pytest.approx(
        (4, 2.5, np.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4, *[None] * 3)
    )
    assert stats["it's"] == (4, *[None] * 7, 4, "", 1)
    assert stats["draft"] == (2, *[None] * 7, 2, "false", 1)
    assert stats["void"] == (0, *[None] * 7, 0, None, None)


@pytest.mark.parametrize("column", ["size", "void"])
def test_describe_all_handles_numeric_only_or_string_only_tables(table, column):
    assert collect_sorted_rows(
        profile.describe_all(table.select(column)), "column_name"
    ) == [(column,)]


def test_stddev_is_numerically_stable_for_large_values(spark):
    stats = profile.describe_numeric(spark.range(10**12, 10**12 + 7)).first()
    assert stats.std == pytest.approx(np.std(range(7), ddof=1), rel=1e-12)


def test_approx_audit_counts_empty_strings_as_present_and_nan_as_missing(table):
    estimates = collect_sorted_rows(
        profile.audit_table_approx(table),
        "column_name",
        "n_present",
        "n_missing",
        "approx_unique",
    )
    assert estimates == collect_sorted_rows(
        profile.audit(table), "column_name", "n_present", "n_missing", "n_unique"
    )


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(300_000, numPartitions=70).selectExpr(
        "id", "string(id % 50000) AS text"
    )
    estimates = dict(
        collect_sorted_rows(
            profile.audit_table_approx(df), "column_name", "approx_unique"
        )
    )
    assert estimates == pytest.approx({"id": 300_000, "text": 50_000}, rel=0.03)


def test_approx_audit_matches_reference_on_sample_table(spark, data_dir):
    expected = (
        run_reference_sql("audit_columns", data_dir)
        .to_pandas()
        .set_index("column_name")
    )
    actual = (
        profiling.audit_columns_approx(spark, data_dir)
        .toPandas()
        .set_index("column_name")
        .loc[expected.index]
    )
    assert actual[["n_present", "n_missing"]].equals(
        expected[["n_present", "n_missing"]]
    )
    assert (
        (actual.approx_unique - expected.n_unique).abs()
        <= np.maximum(0.05 * expected.n_unique, 2)
    ).all()


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    cohort = pd.read_parquet(f"{data_dir}/contributor_cohort.parquet")
    stats = profiling.describe_numeric_approx(spark, data_dir).collect()
    assert {row.column_name for row in stats} == set(cohort.select_dtypes("number"))
    for row in stats:
        values = cohort[row.column_name]
        expected = values.agg(["count", "mean", "std", "min", "max"]).tolist()
        assert [
            row.n_values,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ] == pytest.approx(expected)
        for probability, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = 1 + np.flatnonzero(np.sort(values) == quartile)
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )
