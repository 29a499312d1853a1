"""Brute-force reference implementations for verifying results on small inputs."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd

from comeback.ml.trees import LEAF, Ensemble, Tree


def compute_retention_rows(
    pull_requests: list[dict], n: int, window: timedelta
) -> list[tuple]:
    """Return (user ID, merged fraction, association, mean gap, span, label or None if censored) per eligible author."""
    observation_end = max(
        (row["created_at"] for row in pull_requests if row["created_at"]), default=None
    )
    rows_by_user = defaultdict(list)
    for row in pull_requests:
        if row["user_id"] is not None and row["created_at"]:
            rows_by_user[row["user_id"]].append(row)
    result = []
    for user_id, rows in sorted(rows_by_user.items()):
        rows.sort(key=lambda row: (row["created_at"], row["id"], row["fetched_at"]))
        if len(rows) < n:
            continue
        timestamps = [row["created_at"] for row in rows]
        cutoff = timestamps[n - 1]
        gaps = [
            (later - earlier).days
            for earlier, later in itertools.pairwise(timestamps[:n])
        ]
        associations = [
            row["author_association"]
            for row in rows[:n]
            if row["author_association"] is not None
        ]
        is_retained = any(
            cutoff < timestamp <= cutoff + window for timestamp in timestamps
        )
        result.append(
            (
                user_id,
                sum(row["merged_at"] is not None for row in rows[:n]) / n,
                associations[-1] if associations else None,
                sum(gaps) / len(gaps) if gaps else None,
                (cutoff - timestamps[0]).days,
                None if cutoff + window > observation_end else int(is_retained),
            )
        )
    return result


def encode(
    train_df: pd.DataFrame, df: pd.DataFrame, numeric_columns: list[str]
) -> np.ndarray:
    """One-hot encode the association using the categories in `train_df` (null last) and append the numeric columns."""
    categories = sorted(
        set(train_df.author_association), key=lambda value: (value is None, value)
    )
    indicators = [
        [value == category for value in df.author_association]
        for category in categories
    ]
    return np.column_stack([*indicators, df[numeric_columns]]).astype(float)


def mutual_information(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> float:
    """Return the k-NN mutual information estimate (k=3) for one draw of tie-breaking noise, without clipping at 0."""
    psi = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
        - np.euler_gamma
    )
    jittered = x + 1e-7 * rng.standard_normal(len(x))
    distances = np.abs(jittered[:, None] - jittered)
    terms = []
    for row, label in zip(distances, y):
        class_distances = np.sort(row[y == label])
        k = min(3, len(class_distances) - 1)
        terms.append(
            psi[k] - psi[len(class_distances)] - psi[(row < class_distances[k]).sum()]
        )
    return psi[len(x)] + np.mean(terms)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_balanced_logistic(
    x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> tuple[np.ndarray, float, float]:
    """Fit a class-balanced logistic regression with an L2 penalty and return (coefficients, intercept, objective)."""
    design = np.column_stack([x, np.ones(len(x))])
    weight = c * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = sigmoid(design @ beta)
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hessian, design.T @ (weight * (p - y)) + penalty @ beta)
    z = design @ beta
    return (
        beta[:-1],
        beta[-1],
        beta[:-1] @ beta[:-1] / 2 + weight @ (np.logaddexp(0, z) - y * z),
    )


def fit_predict_exact_tree(
    x, target, weight, depth, l2, x_eval, choose_features=None
) -> np.ndarray:
    """Fit a tree using exact greedy split finding and return its predictions for `x_eval`."""

    def score(total_target, total_weight):
        return total_target**2 / (total_weight + l2)

    best_score = score(target.sum(), weight.sum()) + 1e-6
    split = None
    features = choose_features(x) if choose_features else range(x.shape[1])
    for feature in features if depth != 0 and np.ptp(target / weight) > 0 else []:
        values, value_indices = np.unique(x[:, feature], return_inverse=True)
        left_targets, left_weights = (
            np.bincount(value_indices, column).cumsum()[:-1]
            for column in (target, weight)
        )
        scores = score(left_targets, left_weights) + score(
            target.sum() - left_targets, weight.sum() - left_weights
        )
        scores[np.minimum(left_weights, weight.sum() - left_weights) < 1] = 0
        if len(scores) and scores.max() > best_score:
            best_score = scores.max()
            split = (feature, values[scores.argmax() : scores.argmax() + 2].mean())
    predictions = np.full(len(x_eval), target.sum() / (weight.sum() + l2))
    if split:
        train_left = x[:, split[0]] <= split[1]
        eval_left = x_eval[:, split[0]] <= split[1]
        for train_mask, eval_mask in (
            (train_left, eval_left),
            (~train_left, ~eval_left),
        ):
            subset = x[train_mask], target[train_mask], weight[train_mask]
            predictions[eval_mask] = fit_predict_exact_tree(
                *subset, depth - 1, l2, x_eval[eval_mask], choose_features
            )
    return predictions


def boosted_log_odds(
    x, y, x_eval, rounds, depth, learning_rate, positive_weight=1.0
) -> np.ndarray:
    weight = np.where(y == 1, positive_weight, 1.0)
    x_all = np.vstack([x, x_eval])
    log_odds = np.full(
        len(x_all), math.log(weight[y == 1].sum() / weight[y == 0].sum())
    )
    for _ in range(rounds):
        p = sigmoid(log_odds[: len(x)])
        log_odds += learning_rate * fit_predict_exact_tree(
            x, weight * (y - p), weight * p * (1 - p), depth, 1.0, x_all
        )
    return log_odds[len(x) :]


def pipelined_boosting_log_odds(x, y, rounds, depth, learning_rate, l2) -> np.ndarray:
    """Return pipelined boosting log-odds. Each step adds a level to `depth` trees and fits the leaves of the oldest."""
    log_odds = np.full(len(x), math.log(y.sum() / (1 - y).sum()))
    active_trees = []
    for step in range(rounds + depth - 1):
        p = sigmoid(log_odds)
        active_trees += [np.zeros(len(x), int)] * (step < rounds)
        outputs = np.empty((len(active_trees), len(x)))
        for tree_index, leaf_ids in enumerate(active_trees):
            for mask in (leaf_ids == leaf_id for leaf_id in np.unique(leaf_ids)):
                outputs[tree_index, mask] = fit_predict_exact_tree(
                    x[mask], (y - p)[mask], (p * (1 - p))[mask], 1, l2, x[mask]
                )
            active_trees[tree_index] = np.unique(
                np.c_[leaf_ids, outputs[tree_index]], axis=0, return_inverse=True
            )[1]
        if step >= depth - 1:
            log_odds = log_odds + learning_rate * outputs[0]
            active_trees = active_trees[1:]
    return log_odds


def forest_probability(x, y, x_eval, n_trees, rng: np.random.Generator) -> np.ndarray:
    def choose_features(rows: np.ndarray) -> np.ndarray:
        order = rng.permutation(rows.shape[1])
        first_nonconstant = np.argmax(np.ptp(rows[:, order], axis=0) > 0)
        return order[: max(math.isqrt(len(order)), first_nonconstant + 1)]

    bootstrap_samples = (rng.integers(len(x), size=len(x)) for _ in range(n_trees))
    predictions = [
        fit_predict_exact_tree(
            x[rows], 1.0 * y[rows], np.ones(len(x)), -1, 0.0, x_eval, choose_features
        )
        for rows in bootstrap_samples
    ]
    return np.mean(predictions, axis=0)


def expected_output(
    model: Ensemble, row: np.ndarray, known_features: set[int]
) -> float:
    """Return the model output, taking the cover-weighted mean of both children at splits on unknown features."""

    def evaluate_node(tree: Tree, node: int) -> float:
        feature = tree.feature[node]
        children = (tree.left_child[node], tree.right_child[node])
        if feature == LEAF:
            return tree.value[node]
        if feature in known_features:
            return evaluate_node(
                tree, children[int(row[feature] > tree.threshold[node])]
            )
        return (
            sum(tree.cover[child] * evaluate_node(tree, child) for child in children)
            / tree.cover[node]
        )

    return sum(evaluate_node(tree, 0) for tree in model.trees)


def shapley_values(model: Ensemble, row: np.ndarray) -> np.ndarray:
    """Return each feature's marginal contribution, averaged over all feature permutations."""
    values = np.zeros(len(row))
    for order in itertools.permutations(range(len(row))):
        values[list(order)] += np.diff(
            [
                expected_output(model, row, set(order[:size]))
                for size in range(len(row) + 1)
            ]
        )
    return values / math.factorial(len(row))


def roc_auc(label: pd.Series, score: pd.Series) -> float:
    n_positive = label.sum()
    return (score.rank()[label == 1].mean() - (n_positive + 1) / 2) / (
        len(label) - n_positive
    )


def f1(label, prediction) -> float:
    return 2 * np.sum(label * prediction) / max(np.sum(label) + np.sum(prediction), 1)
