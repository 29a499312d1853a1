from __future__ import annotations

import itertools

import numpy as np
import pytest

from comeback.errors import LimitExceededError
from comeback.limits import MAX_TREE_NODES
from comeback.ml import explain, scoring
from comeback.ml.trees import (
    LEAF,
    Ensemble,
    Tree,
    ensemble_to_dataframe,
    read_ensembles,
)
from comeback.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import get_physical_plan, collect_sorted_rows

FEATURE_NAMES = [f"remainder__x{position}" for position in range(4)]


def make_tree(*nodes) -> Tree:
    """Build a tree from (feature, threshold, left, right, cover, value) node tuples."""
    columns = zip(zip(*nodes), (int, float, int, int, float, float))
    return Tree(*(np.array(column, dtype) for column, dtype in columns))


def make_leaf(cover: float, value: float) -> tuple:
    return LEAF, 0, 0, 0, cover, value


def random_tree(rng: np.random.Generator, depth: int) -> Tree:
    """Build a random perfect binary tree. Features can repeat along a path, making some leaves unreachable."""
    n_internal = 2**depth - 1
    nodes = [
        make_leaf(rng.integers(1, 50), rng.normal()) for _ in range(2 * n_internal + 1)
    ]
    for node_id in reversed(range(n_internal)):
        left, right = 2 * node_id + 1, 2 * node_id + 2
        nodes[node_id] = (
            rng.integers(4),
            rng.integers(3),
            left,
            right,
            nodes[left][4] + nodes[right][4],
            0,
        )
    return make_tree(*nodes)


def make_points_df(spark, points):
    rows = [(id_, *map(float, point)) for id_, point in enumerate(points)]
    return create_local_dataframe(
        spark, rows, "id int, x0 double, x1 double, x2 double, x3 double"
    )


AND_TREE = make_tree(
    (0, 0.5, 1, 2, 100, 0),
    make_leaf(50, 0),
    (1, 0.5, 3, 4, 50, 0),
    make_leaf(25, 0),
    make_leaf(25, 80),
)
BINARY_INPUTS = [(x0, x1, 0, 0) for x0, x1 in itertools.product((0, 1), repeat=2)]


def test_shap_values_and_waterfall_for_two_feature_interaction(spark):
    attributions_df = explain.explain_models(
        make_points_df(spark, BINARY_INPUTS),
        {"both": Ensemble(FEATURE_NAMES[:3], [AND_TREE])},
    )
    assert collect_sorted_rows(
        attributions_df, "id", "base_value", "contributions.shap_value"
    ) == [
        (0, 20, pytest.approx([-10, -10, 0])),
        (1, 20, pytest.approx([-30, 10, 0])),
        (2, 20, pytest.approx([10, -30, 0])),
        (3, 20, pytest.approx([30, 30, 0])),
    ]
    waterfall_df = explain.compute_waterfall(attributions_df, "id")
    assert collect_sorted_rows(
        waterfall_df.filter("id = 2"), "step", "feature", "start_value", "end_value"
    ) == [
        (1, FEATURE_NAMES[1], 20, -10),
        (2, FEATURE_NAMES[0], -10, 0),
        (3, FEATURE_NAMES[2], 0, 0),
    ]
    assert "Exchange" not in get_physical_plan(waterfall_df)


def test_deserialized_random_trees_match_brute_force(spark):
    rng = np.random.default_rng(0)
    model = Ensemble(FEATURE_NAMES, [random_tree(rng, depth) for depth in (0, 1, 3, 7)])
    loaded_models = read_ensembles(ensemble_to_dataframe(spark, model, "random"))
    points = rng.integers(0, 4, (25, 4))
    for id_, actual in collect_sorted_rows(
        explain.explain_models(make_points_df(spark, points), loaded_models),
        "id",
        "contributions.shap_value",
    ):
        np.testing.assert_allclose(
            actual, brute_force.shapley_values(model, points[id_]), atol=1e-12
        )
    for id_, actual in collect_sorted_rows(
        scoring.score(make_points_df(spark, points), loaded_models), "id", "log_odds"
    ):
        assert actual == pytest.approx(
            brute_force.expected_output(model, points[id_], {0, 1, 2, 3})
        )


def test_models_with_zero_or_one_feature(spark):
    models = {
        "flat": Ensemble([], [make_tree(make_leaf(1, 0))]),
        "stump": Ensemble(
            FEATURE_NAMES[:1],
            [make_tree((0, 0, 1, 2, 2, 0), make_leaf(1, -800), make_leaf(1, 800))],
        ),
    }
    df = make_points_df(spark, BINARY_INPUTS[1:3])
    scores = collect_sorted_rows(
        scoring.score(df, models), "model_name", "id", "probability", "prediction"
    )
    assert scores == [
        ("flat", 0, 0.5, 0),
        ("flat", 1, 0.5, 0),
        ("stump", 0, 0, 0),
        ("stump", 1, 1, 1),
    ]
    dependence_df = explain.compute_dependence(
        explain.explain_models(df, models), "id", FEATURE_NAMES[0]
    )
    assert collect_sorted_rows(dependence_df) == [
        ("stump", 0, 0, -800, None, None),
        ("stump", 1, 1, 800, None, None),
    ]
    assert (
        scoring.score(df, {}).collect()
        == explain.explain_models(df, {}).collect()
        == []
    )


def test_dependence_selects_interacting_feature(spark):
    points = np.c_[np.random.default_rng(0).integers(0, 2, (200, 3)), np.zeros(200)]
    attributions_df = explain.explain_models(
        make_points_df(spark, points), {"both": Ensemble(FEATURE_NAMES, [AND_TREE])}
    )
    actual = collect_sorted_rows(
        explain.compute_dependence(attributions_df, "id", FEATURE_NAMES[0]),
        "id",
        "partner",
        "partner_value",
    )
    assert actual == [
        (id_, FEATURE_NAMES[1], point[1]) for id_, point in enumerate(points)
    ]
    correlations = dict(
        collect_sorted_rows(explain.summary(attributions_df), "feature", "correlation")
    )
    assert (
        correlations[FEATURE_NAMES[0]] > 0.5
        and correlations[FEATURE_NAMES[2]] is correlations[FEATURE_NAMES[3]] is None
    )


def test_rejects_models_too_large_to_broadcast(spark, set_limit):
    set_limit(MAX_TREE_NODES, 4)
    with pytest.raises(LimitExceededError):
        read_ensembles(
            ensemble_to_dataframe(spark, Ensemble(FEATURE_NAMES, [AND_TREE]), "both")
        )
