"""Test model training queries against reference implementations and holdout metrics on the sample tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from comeback.domains import NUMERIC_FEATURES
from comeback.ml.grids import GRIDS
from comeback.plans.training import sweep_freeze_point
from comeback.queries import get_query_catalogue, models
from tests import brute_force
from tests.helpers import (
    computed_ahead,
    make_synthetic_cohort,
    make_pull_request,
    collect_sorted_rows,
    run_reference_sql,
    write_frame,
    write_log,
)

NUMERIC_COLUMNS = list(NUMERIC_FEATURES)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    query_names = [
        name
        for name, query in get_query_catalogue().items()
        if hasattr(query, "__wrapped__") and name != "final_holdout"
    ]
    with computed_ahead(
        lambda name: get_query_catalogue()[name](spark, data_dir).toPandas(),
        zip(query_names),
    ) as cached:
        yield cached


@pytest.fixture(scope="module")
def cohort(data_dir, result) -> pd.DataFrame:
    preprocessed_df = run_reference_sql("preprocess_dataset", data_dir).to_pandas()
    return preprocessed_df.merge(result("stratified_split"), validate="1:1")


@pytest.fixture
def short_search(monkeypatch):
    """Reduce the boosting parameter grid, since two other queries already cover the full grid search."""
    reduced_grid = GRIDS["boosted_trees"].with_values(
        {"rate": [0.1], "depth": [3, 5], "rounds": [50]}
    )
    monkeypatch.setitem(GRIDS, "boosted_trees", reduced_grid)


def compute_reference_probabilities(
    train_df: pd.DataFrame, eval_df: pd.DataFrame, feature_indices=slice(None)
) -> np.ndarray:
    x_train, x_eval = (
        brute_force.encode(train_df, df, NUMERIC_COLUMNS)[:, feature_indices]
        for df in (train_df, eval_df)
    )
    coefficients, intercept, _ = brute_force.fit_balanced_logistic(
        x_train, train_df.label.to_numpy()
    )
    return brute_force.sigmoid(x_eval @ coefficients + intercept)


def test_logistic_regression(result, cohort):
    df = cohort.merge(result("logistic_regression"))
    assert len(df) == len(cohort)
    np.testing.assert_allclose(
        df.probability,
        compute_reference_probabilities(df[df.split == "train"], df),
        atol=1e-4,
    )


def test_logistic_coefficients(result, cohort):
    actual = result("logistic_coefficients").sort_values("position")
    x = brute_force.encode(cohort, cohort, NUMERIC_COLUMNS)
    coefficients, intercept, objective = brute_force.fit_balanced_logistic(
        x, cohort.label.to_numpy()
    )
    np.testing.assert_allclose(
        actual.coefficient, [intercept, *coefficients], atol=1e-3
    )
    np.testing.assert_allclose(actual.objective, objective, rtol=1e-8)


def test_baseline_and_sweep_use_untransformed_gap(result, data_dir):
    df = (
        run_reference_sql("retention_dataset", data_dir)
        .to_pandas()
        .merge(result("baseline_holdout"), how="outer")
    )
    train_df, validation_df, test_df = (
        df[df.split == name] for name in ("train", "validation", "test")
    )
    np.testing.assert_allclose(
        df.probability,
        compute_reference_probabilities(df[df.split != "test"], df),
        atol=1e-3,
    )
    np.testing.assert_allclose(
        df.test_f1, brute_force.f1(test_df.label, test_df.prediction)
    )

    sweep = result("sweep_freeze_point").set_index("n").sort_index()
    funnel = (
        run_reference_sql("cohort_funnel", data_dir)
        .to_pandas()
        .set_index("n")
        .sort_index()
    )
    assert sweep[["n_positive", "n_negative"]].equals(
        funnel[["n_positive", "n_negative"]]
    )
    assert sweep.is_trusted.equals(
        funnel[["n_positive", "n_negative"]].min(axis=1) >= 100
    )
    assert sweep.n_validation[3] == len(validation_df)
    expected_f1 = brute_force.f1(
        validation_df.label,
        compute_reference_probabilities(train_df, validation_df) > 0.5,
    )
    assert sweep.validation_score[3] == pytest.approx(expected_f1)


def test_sweep_scores_only_cohorts_with_enough_rows_per_class(spark, tmp_path):
    gaps = {user: 1 if user < 30 else 40 for user in range(50)}
    pull_requests = [
        make_pull_request(10 * user + i, user, i * gap)
        for user, gap in gaps.items()
        for i in range(3 + (gap == 1))
    ]
    source = write_log(
        tmp_path / "log.parquet", [*pull_requests, make_pull_request(0, None, 999)]
    )
    scores_df = sweep_freeze_point(
        spark, source, str(tmp_path), ns=(2, 3, 5), min_trusted_rows=20, log_gap=True
    )
    assert collect_sorted_rows(scores_df) == [
        (2, 50, 50, 0, False, 5, None, None, None, None),
        (3, 50, 30, 20, True, 5, 3, 0, 0, 1.0),
        (5, 0, 0, 0, False, 0, None, None, None, None),
    ]


def test_mutual_information(result, cohort):
    rng = np.random.default_rng(0)
    columns = brute_force.encode(cohort, cohort, NUMERIC_COLUMNS).T
    expected = [
        brute_force.mutual_information(x, cohort.label.to_numpy(), rng) for x in columns
    ]
    actual = result("mutual_information").sort_values("position").score
    np.testing.assert_allclose(actual, expected, atol=1.5 / np.sqrt(len(cohort)))


def test_cross_validate(result, cohort):
    df = cohort.merge(result("cross_validate")).merge(result("stratified_folds"))
    feature_names = (
        result("mutual_information").sort_values("position").feature.tolist()
    )
    assert len(df) == len(cohort)
    for fold, holdout_df in df.groupby("fold"):
        feature_indices = [
            feature_names.index(name)
            for name in holdout_df.selected_features.iloc[0].split(",")
        ]
        assert len(feature_indices) == 4 and feature_indices == sorted(feature_indices)
        expected = compute_reference_probabilities(
            df[df.fold != fold], holdout_df, feature_indices
        )
        np.testing.assert_allclose(holdout_df.probability, expected, atol=1e-4)
        np.testing.assert_allclose(
            holdout_df.fold_f1, brute_force.f1(holdout_df.label, holdout_df.prediction)
        )
    scores = df.groupby("fold").fold_f1.first()
    assert [df.mean_f1[0], df.std_f1[0]] == pytest.approx(
        [scores.mean(), scores.std(ddof=0)]
    )


@pytest.mark.parametrize(
    "name",
    ["random_forest", "boosted_trees", "boosted_trees_weighted", "train_final_model"],
)
def test_tree_models_are_calibrated_and_meet_holdout_auc_threshold(
    result, cohort, name
):
    df = cohort.merge(result(name))
    assert len(df) == len(cohort) and df.prediction.eq(df.probability > 0.5).all()
    assert (
        df.groupby(["author_association", *NUMERIC_COLUMNS], dropna=False)
        .probability.nunique()
        .eq(1)
        .all()
    )
    train_mask = df.split != "test" if "positive_weight" in df else df.split == "train"
    train_df = df[train_mask]
    holdout_df = df[~train_mask]
    sample_weights = np.where(
        train_df.label == 1, train_df.get("positive_weight", 1), 1
    )
    expected_mean = 0.5 if "positive_weight" in df else train_df.label.mean()
    assert np.average(train_df.probability, weights=sample_weights) == pytest.approx(
        expected_mean, abs=0.01
    )
    baseline_auc = brute_force.roc_auc(
        holdout_df.label, -holdout_df.avg_days_between_prs
    )
    assert (
        brute_force.roc_auc(holdout_df.label, holdout_df.probability)
        > baseline_auc - 0.06
    )


def test_boosting_loss_curve(result, cohort):
    curve = result("boosting_loss_curve").sort_values("n_rounds")
    train_df = cohort[cohort.split == "train"]
    assert curve.n_rounds.tolist() == list(range(1, 201))
    assert (
        curve.train_loss.is_monotonic_decreasing
        and (curve.train_loss < curve.baseline_loss).all()
    )
    x = brute_force.encode(train_df, train_df, NUMERIC_COLUMNS)
    y = train_df.label.to_numpy()
    log_odds = brute_force.boosted_log_odds(x, y, x, 200, 3, 0.1)
    assert curve.train_loss.iloc[-1] == pytest.approx(
        np.mean(np.logaddexp(0, log_odds) - y * log_odds), abs=0.01
    )


def test_class_weighting_trades_off_recall_between_classes(result):
    comparison = (
        result("compare_class_weighting").set_index(["variant", "label"]).sort_index()
    )
    assert comparison.recall["weighted", 0] > comparison.recall["unweighted", 0]
    assert comparison.recall["weighted", 1] < comparison.recall["unweighted", 1]
    correct_df = result("boosted_trees_weighted").query(
        "split == 'test' and label == prediction"
    )
    assert (
        comparison.n_correct["weighted"].to_dict()
        == correct_df.label.value_counts().to_dict()
    )


def test_compare_models(result, cohort):
    comparison = result("compare_models").set_index("model")
    test_df = cohort[cohort.split == "test"]
    assert set(comparison.index) == {
        "logistic_regression",
        "random_forest",
        "boosted_trees",
    }
    assert (comparison.tp + comparison.fn).eq(
        test_df.label.sum()
    ).all() and comparison.n_test.eq(len(test_df)).all()
    assert (comparison.accuracy > test_df.label.mean()).all()
    matching_candidate = result("tune_logistic").query("c == 1 and k == '4'")
    assert (
        comparison.cv_mean_f1["logistic_regression"]
        == matching_candidate.mean_f1.item()
    )


@pytest.mark.parametrize(
    ("name", "size"),
    [("tune_logistic", 20), ("tune_random_forest", 24), ("tune_boosted_trees", 108)],
)
def test_grid_search_evaluates_only_best_candidate_on_test_set(
    result, cohort, name, size
):
    candidates = result(name).set_index("candidate").sort_index()
    assert candidates.index.tolist() == list(range(1, size + 1))
    assert (
        candidates.index[candidates.is_best].tolist()
        == candidates.dropna().index.tolist()
        == [candidates.mean_f1.idxmax()]
    )
    best = candidates[candidates.is_best].iloc[0]
    assert best.tn + best.fp + best.fn + best.tp == (cohort.split == "test").sum()
    assert best.test_f1 == pytest.approx(best.mean_f1, abs=0.06)


@pytest.mark.usefixtures("short_search")
def test_final_model_trains_on_non_test_rows_and_beats_all_positive_baseline(
    result, cohort
):
    test_mask = cohort.split == "test"
    assert sorted(result("union_train_validation").user_id) == sorted(
        cohort.user_id[~test_mask]
    )
    report = result("final_holdout").set_index("item")
    labels = cohort.label[test_mask]
    assert report.support[["0", "1"]].tolist() == np.bincount(labels).tolist()
    assert report.f1["1"] > brute_force.f1(labels, np.ones(len(labels)))


def test_shap_additivity_holds_for_every_test_row(result, cohort):
    by_user = result("explain_trained_model").groupby("user_id")
    assert (
        set(by_user.groups) == set(cohort.user_id[cohort.split == "test"])
        and by_user.size().eq(4).all()
    )
    np.testing.assert_allclose(
        by_user.base_value.first() + by_user.shap_value.sum(),
        by_user.log_odds.first(),
        atol=1e-9,
    )


def test_reloaded_model_produces_identical_scores(result, data_dir):
    scores = result("save_and_reload_model")
    assert sorted(scores.user_id) == sorted(
        pd.read_parquet(f"{data_dir}/new_contributors.parquet").user_id
    )
    assert scores.probability_before.equals(scores.probability_after)


def test_full_study_returns_one_prediction_per_author(result, short_search):
    predictions = result("run_full_study")
    assert predictions.user_id.is_unique and set(predictions.split) == {
        "train",
        "validation",
        "test",
    }
    assert predictions.prediction.eq(predictions.probability > 0.5).all()


def test_queries_return_no_rows_when_minority_class_is_too_small(spark, tmp_path):
    write_frame(
        tmp_path / "contributor_cohort.parquet",
        make_synthetic_cohort(40).assign(label=[0] * 9 + [1] * 31),
    )
    write_log(tmp_path / "pull_requests.parquet", [])
    guarded_queries = [
        query
        for query in get_query_catalogue().values()
        if hasattr(query, "__wrapped__")
    ]
    assert models.train_final_model in guarded_queries
    assert [
        query.__name__
        for query in guarded_queries
        if query(spark, str(tmp_path)).count()
    ] == []
