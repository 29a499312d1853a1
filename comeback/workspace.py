"""Utilities for checkpointing, caching, config overrides, bounded collects and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from comeback.errors import ComebackError, LimitExceededError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(sc))
    return configured_dir or sc.getCheckpointDir()


def _get_local_checkpoint_dir(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise ComebackError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_temp_dir().name


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="comeback-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_count(
    frame: DataFrame, predicate: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint all rows and count those matching a SQL predicate in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(observation, F.expr(f"count_if({predicate}) AS n"))
    )
    return checkpointed_df, observation.get["n"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed from their lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Overrides are visible to other threads, so they must not affect results.

    Each block restores only the settings it changed, so overlapping blocks still restore the original config.
    """
    previous = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key)) != value
    }
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise `LimitExceededError` instead of truncating if there are over `limit`."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LimitExceededError(f"More than {limit:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
