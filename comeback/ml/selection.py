"""Keeping the features that tell most about the label."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.errors import ComebackError
from comeback.functions.columns import parse_expressions
from comeback.ml.information import mutual_information
from comeback.ml.stages import (
    FittedStage,
    feature_names,
    declare_param,
    with_copies,
    with_features,
)

FeatureCount = int | Literal["all"]

# Maps encoded rows to one row of `position` and `score` per feature.
Scorer = Callable[[DataFrame], DataFrame]

CANDIDATE_KS: tuple[FeatureCount, ...] = (2, 3, 4, "all")


def information_scores(encoded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each feature's `position` and, as `score`, its mutual information with the label in the groups `by`."""
    counts = (
        with_copies(encoded)
        .selectExpr(*by, "label", "copies", "posexplode(features) AS (position, value)")
        .groupBy(*by, "position", "value")
        .agg(
            *parse_expressions(
                "sum(copies * (1 - label)) AS n_negative",
                "sum(copies * label) AS n_positive",
            )
        )
    )
    return mutual_information(counts, [*by, "position"])


def score_features(
    encoded: DataFrame, scorer: Scorer = information_scores
) -> dict[int, float]:
    """Every feature's score by its position; 0 if there are no rows."""
    unscored = dict.fromkeys(range(len(feature_names(encoded))), 0.0)
    return unscored | dict(scorer(encoded).select("position", "score").collect())


def top_k_positions(scores: Mapping[int, float], k: FeatureCount) -> tuple[int, ...]:
    """The positions of the `k` highest scores, in their original order. Ties go to the higher position."""
    if k != "all" and not (isinstance(k, int) and k > 0):
        raise ComebackError(
            f"The number of features must be positive or 'all', not {k!r}"
        )
    ranked = sorted(
        scores, key=lambda position: (scores[position], position), reverse=True
    )
    return tuple(sorted(ranked if k == "all" else ranked[:k]))


class SelectKBest(Estimator):
    """Learns which `k` features score highest."""

    def __init__(self, k: FeatureCount = "all", scorer: Scorer = information_scores):
        super().__init__()
        self.k = k
        self.scorer = scorer

    def _fit(self, dataset: DataFrame) -> FeatureSubset:
        n_features = len(feature_names(dataset))
        if self.k == "all" or self.k >= n_features:
            return FeatureSubset(positions=list(range(n_features)))
        return FeatureSubset(
            positions=list(
                top_k_positions(score_features(dataset, self.scorer), self.k)
            )
        )


class FeatureSubset(FittedStage):
    """Narrows `features` to some of its elements."""

    positions = declare_param("positions", "the elements to keep")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = feature_names(dataset)
        positions = self.getOrDefault(self.positions)
        kept = F.expr(
            f"array({', '.join(f'features[{position}]' for position in positions)})"
        )
        return with_features(dataset, kept, [names[position] for position in positions])
