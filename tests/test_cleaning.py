from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comeback.errors import SchemaError
from comeback.plans.cleaning import clean_table, parse_time_columns
from tests.helpers import read_report, collect_sorted_rows

VALID_TIMESTAMPS = [
    "2020-01-31T23:59:59Z",
    "2020-02-29T00:00:00Z",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
]
# Synthetic, deliberately malformed timestamps.
INVALID_TIMESTAMPS = [
    *(
        "",
        " 2020-01-31T23:59:59Z",
        "2020-01-31T23:59:59Z\n",
        "2020-01-31 23:59:59",
        "2020-01-31t23:59:59z",
    ),
    *(
        "2021-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2020-01-31T24:00:00Z",
        "2020-01-31T23:59:60Z",
    ),
    *(
        "2020-1-31T23:59:59Z",
        "2020-01-31T23:59:59.5Z",
        "２０２０-01-31T23:59:59Z",
        "now",
    ),
]


@pytest.fixture
def dirty(tmp_path) -> str:
    row_numbers = range(1, 41)
    columns = {
        "user.id": [i % 8 for i in row_numbers],
        "created_at": [
            f"2020-01-01T00:00:{i:02}Z" if i > 1 else "soon" for i in row_numbers
        ],
        "merged_at": pa.nulls(40, pa.string()),
        "all_missing": [float("nan") if i % 2 else None for i in row_numbers],
        "user.avatar_URL": [f"picture {i}" for i in row_numbers],
        "locked": [False] * 40,
        "signed_zero": [0.0, -0.0] * 20,
        "flag_or_null": ["x", None] * 20,
        "sparse_edge": [i if i <= 2 else None for i in row_numbers],
        "sparse_at": ["never" if i == 5 else None for i in row_numbers],
        "body": ["" if i == 2 else None for i in row_numbers],
        "title": [f"title {i}" if i < 40 else None for i in row_numbers],
    }
    pq.write_table(pa.table(columns), tmp_path / "raw.parquet")
    return str(tmp_path / "raw.parquet")


def test_cleaning_drops_fills_parses_and_quarantines(spark, dirty, tmp_path):
    cleaned_df = clean_table(spark, dirty, str(tmp_path))
    assert read_report(tmp_path)["dropped_columns"] == {
        "all_missing": "empty",
        "user.avatar_URL": "url",
        "locked": "constant",
        "signed_zero": "constant",
        "sparse_at": "sparse",
    }
    assert cleaned_df.columns == [
        "user.id",
        "created_at",
        "merged_at",
        "flag_or_null",
        "sparse_edge",
        "body",
        "title",
    ]
    assert (
        dict(cleaned_df.dtypes)["created_at"]
        == dict(cleaned_df.dtypes)["merged_at"]
        == "timestamp"
    )
    assert collect_sorted_rows(cleaned_df.groupBy("body").count()) == [
        ("", 1),
        ("no_description", 38),
    ]
    assert cleaned_df.filter("title = 'no_title'").count() == 1
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(
        quarantined_df.selectExpr("title", "inline(bad_times)")
    ) == [("title 1", "created_at", "soon")]


def test_already_cleaned_table_raises_instead_of_quarantining_all_rows(
    spark, dirty, tmp_path
):
    clean_table(spark, dirty, str(tmp_path))
    with pytest.raises(SchemaError, match="created_at, merged_at hold timestamps"):
        clean_table(spark, f"{tmp_path}/cleaned", f"{tmp_path}/again")


def test_sparse_column_threshold_is_configurable(spark, dirty, tmp_path):
    cleaned_df = clean_table(spark, dirty, str(tmp_path), sparse_percent=50)
    assert (
        "flag_or_null" in cleaned_df.columns and "sparse_edge" not in cleaned_df.columns
    )


def test_standalone_parsing_validates_all_timestamp_columns(spark, dirty, tmp_path):
    summary_df = parse_time_columns(spark, dirty, str(tmp_path))
    expected = [
        ("created_at", 0, 39, 1),
        ("merged_at", 40, 0, 0),
        ("sparse_at", 39, 0, 1),
    ]
    assert (
        collect_sorted_rows(summary_df, "column_name", "n_null", "n_parsed", "n_bad")
        == expected
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("parsed", "quarantine")
    ] == [38, 2]
