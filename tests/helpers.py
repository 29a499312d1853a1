"""Helpers for building small test inputs and comparing tables."""

from __future__ import annotations

import contextlib
import functools
import io
import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from comeback.queries.specifications import load_specifications

START = datetime(2020, 1, 1, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
PULL_REQUEST_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "user_id": pa.int64(),
        "user_login": pa.string(),
        "created_at": _TIMESTAMP_TYPE,
        "merged_at": _TIMESTAMP_TYPE,
        "author_association": pa.string(),
        "title": pa.string(),
        "body": pa.string(),
        "updated_at": _TIMESTAMP_TYPE,
        "fetched_at": _TIMESTAMP_TYPE,
    }
)


def day(number: float | None) -> datetime | None:
    """Return the timestamp `number` days after 2020-01-01 UTC, or None if `number` is None."""
    return None if number is None else START + timedelta(days=number)


def make_pull_request(
    pr_id,
    user_id,
    created,
    merged=None,
    association="NONE",
    updated=0,
    fetched=0,
    **text_fields,
) -> dict:
    """Build a synthetic activity log row. Timestamps are given as day offsets from `START`."""
    return {
        "id": pr_id,
        "user_id": user_id,
        "user_login": None if user_id is None else f"user{user_id}",
        "created_at": day(created),
        "merged_at": day(merged),
        "author_association": association,
        "updated_at": day(updated),
        "fetched_at": day(fetched),
        **text_fields,
    }


def write_rows(path: Path, rows: list[dict], schema: pa.Schema | None = None) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_log(path: Path, rows: list[dict]) -> str:
    return write_rows(path, rows, PULL_REQUEST_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_report(report_dir: Path) -> dict:
    return json.loads((report_dir / "report.json").read_text())


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query's reference SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(load_specifications()[name]).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], name


def _normalise_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = {
        field.name: _TIMESTAMP_TYPE if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def make_synthetic_cohort(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate a labelled cohort in which short gaps, merged PRs and membership make retention more likely."""
    rng = np.random.default_rng(seed)
    gap_days = rng.integers(0, 100, n_rows) / 2
    merged = rng.integers(0, 4, n_rows) / 3
    association = rng.choice(
        np.array(["NONE", "MEMBER", "", None]), n_rows, p=[0.6, 0.3, 0.05, 0.05]
    )
    log_odds = 6 - 2.2 * np.log1p(gap_days) + 1.5 * merged + (association == "MEMBER")
    return pd.DataFrame(
        {
            "user_id": 7 * np.arange(n_rows) - 100,
            "n_obs_prs": 3,
            "frac_merged": merged,
            "author_association": association,
            "avg_days_between_prs": gap_days,
            "days_to_reach_nth_pr": rng.integers(0, 20, n_rows),
            "label": (rng.logistic(size=n_rows) < log_odds).astype(np.int32),
        }
    )


def write_frame(path: Path, pandas_df: pd.DataFrame) -> str:
    pandas_df.to_parquet(path, index=False)
    return str(path)


def to_spark(spark, pandas_df: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))


def make_page(
    page_id: int,
    payload,
    status: int | None = 200,
    repo: int = 1,
    number: int | None = None,
) -> dict:
    """Build a synthetic API response row. The payload is serialised as JSON unless it is a string or None."""
    return {
        "page_id": page_id,
        "repo_id": repo,
        "page_no": number or page_id,
        "fetched_at": day(page_id),
        "http_status": status,
        "payload": (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        ),
    }


def write_pages(path: Path, pages: list[dict]) -> str:
    int_fields = {
        "page_id": pa.int64(),
        "repo_id": pa.int64(),
        "page_no": pa.int32(),
        "http_status": pa.int32(),
    }
    return write_rows(
        path,
        pages,
        pa.schema(int_fields | {"fetched_at": _TIMESTAMP_TYPE, "payload": pa.string()}),
    )


@contextlib.contextmanager
def computed_ahead(compute: Callable, cases: Iterable[tuple]):
    """Yield a cached `compute` that precomputes `cases` in the background, since one query leaves most cores idle."""
    with ThreadPoolExecutor(3) as pool:
        futures = {case: pool.submit(compute, *case) for case in cases}

        @functools.cache
        def get_result(*case):
            return (
                futures[case].result()
                if case in futures and not futures[case].cancel()
                else compute(*case)
            )

        yield get_result
        pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate a crash in fault injection tests."""


@contextlib.contextmanager
def stopping(owner, name: str, when=lambda *args: True):
    """Patch a function to raise `SimulatedCrash` on calls matching `when`, and assert that the block triggers it."""
    original, crashes = getattr(owner, name), []

    def crash_or_run(*args, **kwargs):
        if when(*args):
            crashes.append(name)
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, crash_or_run), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield
    assert crashes
