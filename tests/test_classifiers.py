from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from comeback.domains import NUMERIC_FEATURES
from comeback.errors import ConvergenceError, LimitExceededError
from comeback.limits import MAX_TREE_NODES
from comeback.ml import binning, growing, logistic
from comeback.ml.classifier import TrainingSet
from comeback.ml.encoding import FeatureEncoder
from comeback.ml.logistic import BalancedLogistic
from comeback.ml.pipeline import fit_pipeline, selected_features
from comeback.ml.tree_learners import BoostedTrees, RandomForest, compute_loss_by_round
from comeback.plans.training import save_model
from tests import brute_force
from tests.helpers import make_synthetic_cohort, collect_sorted_rows, to_spark

TRAIN = make_synthetic_cohort(1500)
NEW = make_synthetic_cohort(600, seed=1).replace({"": "NEVER_SEEN"})
X = brute_force.encode(TRAIN, TRAIN, list(NUMERIC_FEATURES))
Y = TRAIN.label.to_numpy()
NEW_X = brute_force.encode(TRAIN, NEW, list(NUMERIC_FEATURES))


def predict_probabilities(spark, model, pandas_df) -> np.ndarray:
    return np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                model.transform(to_spark(spark, pandas_df)), "user_id", "probability"
            )
        ]
    )


@pytest.mark.parametrize("c", [0.01, 100])
def test_logistic_regression_matches_reference_with_unseen_categories(spark, c):
    coefficients, intercept, _ = brute_force.fit_balanced_logistic(X, Y, c)
    actual = predict_probabilities(
        spark, fit_pipeline(to_spark(spark, TRAIN), BalancedLogistic(c)), NEW
    )
    np.testing.assert_allclose(
        actual, brute_force.sigmoid(NEW_X @ coefficients + intercept), atol=2e-3
    )


def test_mllib_fallback_for_wide_data_matches_newton_solver(spark, monkeypatch):
    newton_probs = predict_probabilities(
        spark, fit_pipeline(to_spark(spark, TRAIN), BalancedLogistic()), NEW
    )
    monkeypatch.setattr(logistic, "MAX_NEWTON_NUMBERS", 0)
    mllib_probs = predict_probabilities(
        spark, fit_pipeline(to_spark(spark, TRAIN), BalancedLogistic()), NEW
    )
    np.testing.assert_allclose(mllib_probs, newton_probs, atol=2e-3)


def test_logistic_regression_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NEWTON_PASSES", 2)
    with pytest.raises(ConvergenceError):
        fit_pipeline(to_spark(spark, TRAIN), BalancedLogistic())


@pytest.mark.parametrize("weight", [1.0, 0.4])
def test_sequential_boosting_matches_reference(spark, weight):
    model = fit_pipeline(
        to_spark(spark, TRAIN), BoostedTrees(15, 4, 0.3, weight, overlap=1)
    )
    expected = brute_force.sigmoid(
        brute_force.boosted_log_odds(X, Y, X, 15, 4, 0.3, weight)
    )
    np.testing.assert_allclose(
        predict_probabilities(spark, model, TRAIN), expected, atol=1e-9
    )


@pytest.mark.parametrize("l2", [1.0, 50.0])
def test_pipelined_boosting_matches_reference(spark, l2):
    model = fit_pipeline(to_spark(spark, TRAIN), BoostedTrees(15, 3, 0.3, l2=l2))
    expected = brute_force.sigmoid(
        brute_force.pipelined_boosting_log_odds(X, Y, 15, 3, 0.3, l2)
    )
    np.testing.assert_allclose(
        predict_probabilities(spark, model, TRAIN), expected, atol=1e-9
    )
    assert {tree.cover[0] for tree in model.stages[-1].trees} == {len(TRAIN)}


def test_truncated_model_loss_matches_training_with_fewer_rounds(spark):
    train_df = to_spark(spark, TRAIN)
    model = fit_pipeline(train_df, BoostedTrees(6, 2, 0.1, overlap=1))
    losses = dict(
        compute_loss_by_round(
            model.stages[-1], selected_features(model, train_df)
        ).collect()
    )
    for n_rounds in (1, 6):
        log_odds = brute_force.boosted_log_odds(X, Y, X, n_rounds, 2, 0.1)
        assert losses[n_rounds] == pytest.approx(
            np.mean(np.logaddexp(0, log_odds) - Y * log_odds)
        )


def test_random_forest_matches_reference_within_seed_variation(spark):
    actual = predict_probabilities(
        spark, fit_pipeline(to_spark(spark, TRAIN), RandomForest()), NEW
    )
    reference_a, reference_b = (
        brute_force.forest_probability(X, Y, NEW_X, 50, np.random.default_rng(seed))
        for seed in (0, 1)
    )
    assert (
        np.abs(actual - (reference_a + reference_b) / 2).mean()
        < np.abs(reference_a - reference_b).mean()
    )


@pytest.mark.parametrize("classifier", [RandomForest(15), BoostedTrees(15)], ids=repr)
def test_trees_are_independent_of_row_order_partitioning_and_aggregation_strategy(
    spark, classifier, monkeypatch
):
    expected = predict_probabilities(
        spark, fit_pipeline(to_spark(spark, TRAIN), classifier), NEW
    )
    monkeypatch.setattr(growing, "MAX_COLLECTED_SUMS", 0)
    monkeypatch.setattr(growing, "NODES_PER_GROUP", 20)
    actual = predict_probabilities(
        spark,
        fit_pipeline(to_spark(spark, TRAIN[::-1]).repartition(5), classifier),
        NEW,
    )
    np.testing.assert_array_equal(expected, actual)


def test_collected_sums_limit_is_cumulative_across_passes(
    spark, monkeypatch, collected_sums
):
    classifier = BoostedTrees(15, 2, positive_weight=0.5)
    expected = predict_probabilities(
        spark, fit_pipeline(to_spark(spark, TRAIN), classifier), NEW
    )
    limit = sum(collected_sums) // 2
    collected_sums.clear()
    monkeypatch.setattr(growing, "MAX_COLLECTED_SUMS", limit)
    actual = predict_probabilities(
        spark, fit_pipeline(to_spark(spark, TRAIN), classifier), NEW
    )
    assert 0 < sum(collected_sums) <= limit
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("n_rows", [3_000, 60_000])
def test_binning_and_training_are_consistent_across_data_sizes_with_bounded_blocks(
    spark, n_rows
):
    df = spark.range(n_rows).selectExpr(
        "id % 100 AS kind", "rand(1) AS x", "rand(100) AS y", "int(x > y) AS label"
    )
    training_set = TrainingSet(FeatureEncoder("kind", ["x", "y"]).fit(df).transform(df))
    view = binning.TrainingView(tuple(range(102)))
    bin_layout = training_set.binning(view, binning.DEFAULT_BINS)
    assert [len(edges) for edges in bin_layout.edges] == [2] * 100 + [
        binning.DEFAULT_BINS
    ] * 2
    block_sizes = (
        binning.build_blocks(training_set.rows, [bin_layout])[0]
        .map(lambda block: len(block.bins))
        .collect()
    )
    assert sum(block_sizes) > 0.99 * n_rows and max(block_sizes) < min(
        0.6 * n_rows, 1.1 * binning.BLOCK_CELLS
    )

    model = BoostedTrees(12).fit_view(training_set, view)
    assert (
        model.transform(training_set.rows).where("prediction != label").count()
        < 0.02 * n_rows
    )


def test_bin_count_is_configurable(spark):
    trees = (
        fit_pipeline(to_spark(spark, TRAIN), RandomForest(5, bins=4)).stages[-1].trees
    )
    assert (
        len(
            {
                threshold
                for tree in trees
                for threshold in tree.threshold[tree.feature == 5]
            }
        )
        == 3
    )


def test_random_forest_training_raises_when_node_limit_exceeded(spark, set_limit):
    set_limit(MAX_TREE_NODES, 500)
    with pytest.raises(LimitExceededError, match=MAX_TREE_NODES.setting):
        fit_pipeline(to_spark(spark, TRAIN), RandomForest())


def test_save_model_overwrites_and_preserves_predictions_on_reload(spark, tmp_path):
    for classifier in (RandomForest(5), BalancedLogistic(), BoostedTrees(5)):
        model = fit_pipeline(to_spark(spark, TRAIN), classifier)
        save_model(model, str(tmp_path))
        loaded_model = PipelineModel.load(f"{tmp_path}/model")
        np.testing.assert_array_equal(
            predict_probabilities(spark, loaded_model, NEW),
            predict_probabilities(spark, model, NEW),
        )
