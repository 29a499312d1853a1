"""Test that grid search and refit each collect a bounded number of split statistics, regardless of boosting rounds."""

from __future__ import annotations

import pytest

from comeback.ml import growing
from comeback.plans import training
from tests.helpers import make_synthetic_cohort, write_frame

PARAM_GRID = {"rate": [0.2], "depth": [1], "rounds": [4, 12], "k": ["all"]}
LIMIT = 2_000


@pytest.fixture
def source(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(growing, "MAX_COLLECTED_SUMS", LIMIT)
    return write_frame(tmp_path / "cohort.parquet", make_synthetic_cohort(300))


def test_unweighted_final_model_respects_driver_collect_limit(
    spark, source, tmp_path, collected_sums
):
    predictions_df = training.train_final_model(
        spark, source, str(tmp_path / "out"), PARAM_GRID, weighted=False
    )
    assert predictions_df.filter("prediction IS NOT NULL").count() == 300
    assert 0 < sum(collected_sums) <= 2 * LIMIT


def test_boosted_tree_tuning_respects_driver_collect_limit(
    spark, source, tmp_path, collected_sums
):
    candidates_df = training.tune_model(
        spark, source, str(tmp_path / "out"), grid=PARAM_GRID
    )
    assert candidates_df.filter("mean_f1 > 0.5").count() == 2
    assert 0 < sum(collected_sums) <= 2 * LIMIT
