from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from comeback.limits import MAX_GROWING_LEAVES
from comeback.ml import binning, growing, validation
from comeback.ml.classifier import Classifier, Trial
from comeback.ml.grids import GRIDS
from comeback.ml.logistic import BalancedLogistic
from comeback.ml.pipeline import fit_pipeline, selected_features
from comeback.ml.stages import feature_names
from comeback.ml.tree_learners import BoostedTrees, RandomForest
from comeback.ml.validation import Candidate, CrossValidation, summarise_folds
from tests.helpers import make_synthetic_cohort, collect_sorted_rows, stopping, to_spark


@pytest.fixture(scope="module")
def folds(spark) -> CrossValidation:
    cohort = make_synthetic_cohort(800)
    cohort.loc[0, "author_association"] = "ONLY_ONCE"
    return CrossValidation(to_spark(spark, cohort), n_folds=3)


@pytest.mark.parametrize("k", [3, "all"])
def test_a_fold_gets_the_features_of_a_pipeline_fitted_without_it(folds, k):
    held_out = folds.rows.where("author_association = 'ONLY_ONCE'").first().fold
    alone = fit_pipeline(folds.rows.where(f"fold != {held_out}"), BoostedTrees(1), k)
    names = [
        folds.data.names[position] for position in folds.view(k, held_out).features
    ]
    assert names == feature_names(selected_features(alone, folds.rows))
    assert "cat__author_association_ONLY_ONCE" not in names


@pytest.mark.parametrize(
    "classifier", [BoostedTrees(5, 3), RandomForest(5, 6)], ids=repr
)
def test_a_folds_trees_are_those_of_the_other_folds_whatever_the_held_out_rows_hold(
    spark, classifier
):
    cohort = make_synthetic_cohort(900)
    cohort["avg_days_between_prs"] += np.random.default_rng(1).random(len(cohort))
    original = CrossValidation(to_spark(spark, cohort), n_folds=3)
    shifted = F.expr("avg_days_between_prs / if(fold = 0, 7, 1)")
    changed = CrossValidation(
        original.rows.withColumn("avg_days_between_prs", shifted).drop("fold"),
        n_folds=3,
    )

    alone = fit_pipeline(original.rows.where("fold != 0"), classifier)
    expected = collect_sorted_rows(
        alone.transform(original.rows), "user_id", "probability"
    )
    for model in (
        folds.fit(Candidate(classifier), held_out=0) for folds in (original, changed)
    ):
        assert (
            collect_sorted_rows(
                model.transform(original.rows), "user_id", "probability"
            )
            == expected
        )


@pytest.mark.parametrize(
    "classifiers",
    [
        (BalancedLogistic(0.01), BalancedLogistic(10)),
        (
            BoostedTrees(3, 2),
            BoostedTrees(9, 2),
            BoostedTrees(9, 4, positive_weight=0.5),
        ),
        (RandomForest(4), RandomForest(15)),
    ],
    ids=["logistic", "boosting", "forest"],
)
def test_trials_that_share_work_score_as_if_fitted_one_by_one(folds, classifiers):
    trials = [
        Trial(classifier, folds.view(k, fold))
        for classifier in classifiers
        for k, fold in ((2, 0), ("all", 2))
    ]
    together = type(classifiers[0]).score_trials(folds.data, trials)
    assert collect_sorted_rows(together) == collect_sorted_rows(
        Classifier.score_trials(folds.data, trials)
    )


def test_large_forests_grow_in_waves_with_the_same_scores_and_trees(folds, set_limit):
    forests = RandomForest(3), RandomForest(4), RandomForest(5), RandomForest(5, 3)
    view = folds.view("all", 0)
    trials = [Trial(forest, view) for forest in forests]
    scores = collect_sorted_rows(RandomForest.score_trials(folds.data, trials))
    trees = forests[2].fit_view(folds.data, view).trees

    set_limit(MAX_GROWING_LEAVES, 1_700)
    with mock.patch.object(growing, "Moves", side_effect=growing.Moves) as spy:
        assert (
            collect_sorted_rows(RandomForest.score_trials(folds.data, trials)) == scores
        )
        np.testing.assert_equal(forests[2].fit_view(folds.data, view).trees, trees)
    assert {len(growing.Moves(*call.args).roots) for call in spy.call_args_list} == {
        0,
        2,
        3,
    }


def test_much_work_is_shared_among_more_tasks_than_there_are_cores(
    spark, folds, monkeypatch
):
    monkeypatch.setattr(binning, "BLOCK_CELLS", 1)
    n_tasks = spark.sparkContext.defaultParallelism + 3
    layout = folds.data.binning(folds.view("all"), binning.DEFAULT_BINS)
    blocks, *_ = binning.build_blocks(
        folds.data.rows, [layout], lambda _: n_tasks * binning.MAX_TASK_WORK
    )
    assert blocks.getNumPartitions() == n_tasks


def test_a_stopped_search_skips_finished_candidates_but_not_for_other_rows(
    spark, folds, tmp_path, monkeypatch
):
    monkeypatch.setattr(validation, "CANDIDATES_PER_BATCH", 2)
    candidates = {
        number: Candidate(BoostedTrees(3, depth=number)) for number in (1, 2, 3)
    }
    with stopping(CrossValidation, "fold_scores", when=lambda _, batch: 3 in batch):
        folds.stored_fold_scores(candidates, str(tmp_path))

    original = CrossValidation.fold_scores
    with mock.patch.object(
        CrossValidation, "fold_scores", autospec=True, side_effect=original
    ) as spy:
        resumed = folds.stored_fold_scores(candidates, str(tmp_path))
        CrossValidation(
            to_spark(spark, make_synthetic_cohort(90)), n_folds=3
        ).stored_fold_scores(candidates, str(tmp_path))
    scored = [list(call.args[1]) for call in spy.call_args_list]
    assert scored[0] == [3] and sorted(scored[1:]) == [[1, 2], [3]]
    assert collect_sorted_rows(resumed) == collect_sorted_rows(
        folds.fold_scores(candidates)
    )

    scores = resumed.toPandas().groupby("candidate").f1
    np.testing.assert_allclose(
        collect_sorted_rows(summarise_folds(resumed)),
        np.c_[[1, 2, 3], scores.mean(), scores.std(ddof=0)],
    )


def test_grids_number_their_candidates_with_k_changing_fastest():
    settings = GRIDS["boosted_trees"].settings
    assert (len(settings), len(GRIDS["logistic_regression"].settings)) == (108, 20)
    assert settings[6] == {"rate": 0.01, "depth": 3, "rounds": 100, "k": 3}
    assert len(GRIDS["boosted_trees"].with_values({"k": ["all"]}).candidates()) == 27
    with pytest.raises(ValueError, match="no setting c"):
        GRIDS["boosted_trees"].with_values({"c": [1]})
