from __future__ import annotations

from contextlib import ExitStack
from unittest import mock

import pytest

from comeback import workspace
from comeback.errors import ComebackError, LimitExceededError


def make_session_without_checkpoint_dir(master: str, configured_dir: str | None):
    spark = mock.Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_folder(spark, "job").startswith(f"{configured_dir}/job-")
    assert workspace.new_folder(spark, "job") != workspace.new_folder(spark, "job")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ComebackError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_session_without_checkpoint_dir("yarn", None))
    spark = make_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    assert workspace.get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_defaults_to_temp_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("local[2]", None)
    workspace.get_checkpoint_dir(spark)
    assert "comeback-" in spark.sparkContext.setCheckpointDir.call_args.args[0]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(workspace.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(LimitExceededError):
        workspace.collect_bounded(spark.range(4), 3, "rows")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(size).count for size in (30, 2, 1)]
    ) == [30, 2, 1]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [lambda: 1 / 0])


def test_settings_are_restored_after_errors_and_overlapping_contexts(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(ZeroDivisionError), workspace.tuned(spark, {conf_key: "5"}):
        assert spark.conf.get(conf_key) == "5"
        raise ZeroDivisionError
    assert spark.conf.get(conf_key) == original_value

    with ExitStack() as outer_stack:
        outer_stack.enter_context(workspace.tuned(spark, {conf_key: "5"}))
        with workspace.tuned(spark, {conf_key: "5"}):
            outer_stack.close()
    assert spark.conf.get(conf_key) == original_value
