"""Exact Shapley (SHAP) values for tree ensembles.

Uses the path-dependent value function of Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution
for Tree Ensembles" (2018): a split on a known feature follows the row's branch, and any other split takes the
cover-weighted average of its children. Each leaf contributes a product with one factor per feature on its path.
The Shapley value of a product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature
evaluates exactly with a few points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from comeback.ml.trees import LEAF, Ensemble, Tree

_LEAVES_PER_STEP = 32


class _LeafGroup(NamedTuple):
    """Leaves whose paths split on the same features. Arrays have shape (n_features, n_leaves); `value` is per leaf."""

    features: tuple[int, ...]
    above: np.ndarray
    at_most: np.ndarray
    cover_share: np.ndarray
    value: np.ndarray


def base_value(ensemble: Ensemble) -> float:
    """Return the model's expected output when no feature is known."""
    return math.fsum(
        leaf_value * math.prod(cover_ratio for _, _, cover_ratio in path.values())
        for tree in ensemble.trees
        for leaf_value, path in _iter_leaf_paths(tree)
    )


def shapley_values(ensemble: Ensemble, features: Column) -> Column:
    """Return an array column of feature contributions. Their sum plus the base value equals the model's output."""
    leaf_groups = list(_group_leaves(ensemble.trees))
    n_features = len(ensemble.names)

    def explain_batch(feature_matrix: np.ndarray) -> np.ndarray:
        contributions = np.zeros((len(feature_matrix), n_features))
        for group in leaf_groups:
            contributions[:, group.features] += _compute_contributions(
                group, feature_matrix
            ).T
        return contributions

    return ensemble.apply(features, explain_batch, "array<double>")


def _compute_contributions(group: _LeafGroup, feature_matrix: np.ndarray) -> np.ndarray:
    """Compute a leaf group's Shapley contributions as an array of shape (n_features, n_rows)."""
    feature_values = feature_matrix[:, group.features].T[:, :, None]
    cover_ratio = group.cover_share[:, None]
    delta = (
        (feature_values > group.above[:, None])
        & (feature_values <= group.at_most[:, None])
    ) - cover_ratio
    integral = np.zeros(delta.shape)
    for point, weight in zip(
        *np.polynomial.legendre.leggauss((len(group.features) + 1) // 2)
    ):
        factors = cover_ratio + (point + 1) / 2 * delta
        integral += weight / 2 * group.value * factors.prod(axis=0) / factors
    return np.multiply(integral, delta, out=integral).sum(axis=2)


def _group_leaves(trees: Sequence[Tree]) -> Iterator[_LeafGroup]:
    leaves_by_features: dict[tuple[int, ...], list] = {}
    for tree in trees:
        for value, path in _iter_leaf_paths(tree):
            if path:
                features = tuple(sorted(path))
                leaves_by_features.setdefault(features, []).append(
                    (value, [path[feature] for feature in features])
                )
    for features, leaves in leaves_by_features.items():
        for start in range(0, len(leaves), _LEAVES_PER_STEP):
            values, conditions = zip(*leaves[start : start + _LEAVES_PER_STEP])
            yield _LeafGroup(
                features,
                *np.ascontiguousarray(np.array(conditions).T),
                np.array(values),
            )


def _iter_leaf_paths(
    tree: Tree,
) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Yield each leaf's value with the lower bound, upper bound and cover ratio of each feature on its path."""
    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        feature = int(tree.feature[node])
        threshold = tree.threshold[node]
        if feature == LEAF:
            yield tree.value[node], path
            continue
        lower, upper, cover_ratio = path.get(feature, (-math.inf, math.inf, 1.0))
        for child, interval in (
            (tree.left_child[node], (lower, min(upper, threshold))),
            (tree.right_child[node], (max(lower, threshold), upper)),
        ):
            stack.append(
                (
                    child,
                    path
                    | {
                        feature: (
                            *interval,
                            cover_ratio * tree.cover[child] / tree.cover[node],
                        )
                    },
                )
            )
