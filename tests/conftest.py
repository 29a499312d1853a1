"""Shared fixtures, including the local Spark session and the sample data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from comeback.limits import Limit
from comeback.ml import growing
from comeback.operators import ordering, skew
from comeback.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("comeback-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def set_limit(spark, request):
    """Return a function that overrides a session limit for the duration of the test."""

    def override_limit(limit: Limit, value: int) -> None:
        spark.conf.set(limit.setting, value)
        request.addfinalizer(lambda: spark.conf.unset(limit.setting))

    return override_limit


@pytest.fixture
def collected_sums(monkeypatch) -> list[int]:
    """Record the number of entries in each of a tree level's partial aggregates merged on the driver."""
    sizes, original = [], growing.Sums

    def sums_spy(keys, values):
        sizes.append(len(keys))
        return original(keys, values)

    monkeypatch.setattr(growing, "Sums", sums_spy)
    return sizes


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so that sorting a few hundred rows uses many slices."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10)


@pytest.fixture
def tiny_hot_keys(monkeypatch):
    """Lower the skew threshold so that a key with 20 rows is treated as a hot key."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
