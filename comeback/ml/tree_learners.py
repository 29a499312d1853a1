"""Gradient-boosted trees and random forests.

Both grow level by level on partitioned rows (see `growing`), in one way at every size. A feature has at most
`bins` thresholds, which are quantiles of the rows that a fit may see. Unlike MLlib's learners, these share each
pass among all the folds and settings of a search, and boosting is second-order with a penalty on the leaves.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.numbers import log_loss
from comeback.limits import MAX_GROWING_LEAVES, MAX_TREE_NODES
from comeback.ml.binning import DEFAULT_BINS, Binning, Block, TrainingView, build_blocks
from comeback.ml.classifier import TRIAL_OUTCOMES_SCHEMA, Classifier, TrainingSet, Trial
from comeback.ml.growing import grow_trees, compute_held_out_confusion_counts
from comeback.ml.levels import BaggingConfig, BoostingConfig, FitSpec
from comeback.ml.stages import (
    PREDICTION_EXPR,
    FittedStage,
    declare_param,
    with_copies,
    add_score_columns,
)
from comeback.ml.trees import TREE_SCHEMA, Ensemble, Tree, collect_trees, trees_to_arrow
from comeback.operators.splitting import SEED
from comeback.sources.tables import create_local_dataframe


class TreeModel(FittedStage):
    """Scores rows with trees whose outputs add up to log-odds, or else average to a probability."""

    names = declare_param("names", "the names of the features")
    in_log_odds = declare_param(
        "in_log_odds", "whether the leaves hold log-odds rather than shares of label 1"
    )

    def __init__(self, trees: Sequence[Tree] = (), **params):
        super().__init__(**params)
        self.trees = trees

    @property
    def ensemble(self) -> Ensemble:
        """The trees with the names of their features."""
        return Ensemble(self.getOrDefault(self.names), self.trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        total = self.ensemble.total(F.col("features"))
        if is_boosted(self):
            return add_score_columns(dataset, total)
        return dataset.withColumn("probability", total / len(self.trees)).selectExpr(
            "*", PREDICTION_EXPR
        )

    def write(self) -> DefaultParamsWriter:
        """A writer that stores the trees as Parquet beside the parameters."""
        return _TreeModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """The reader for what `write` stores."""
        return _TreeModelReader(cls)


def is_boosted(model: Model) -> bool:
    """Whether a fitted classifier is a sum of trees in log-odds."""
    return isinstance(model, TreeModel) and model.getOrDefault(model.in_log_odds)


class _TreeModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = self.sparkSession.createDataFrame(trees_to_arrow(self.instance.trees))
        trees.write.parquet(f"{path}/trees")


class _TreeModelReader(DefaultParamsReader):
    def load(self, path: str) -> TreeModel:
        model = super().load(path)
        model.trees = collect_trees(
            self.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees")
        )
        return model


class TreeLearner(Classifier):
    """A classifier whose first trees do not depend on how many follow."""

    n_trees: int
    bins: int

    @property
    @abstractmethod
    def rule(self) -> BoostingConfig | BaggingConfig:
        """The settings in the form that tasks get."""

    def _fit(self, dataset: DataFrame) -> TreeModel:
        data = TrainingSet(dataset)
        return self.fit_view(data, TrainingView(tuple(range(len(data.names)))))

    def fit_view(self, data: TrainingSet, view: TrainingView) -> TreeModel:
        """Fit on a part of a training set. Neither its thresholds nor its trees depend on the other rows."""
        binning = data.binning(view, self.bins)
        blocks, (fit,) = _build_blocks_and_fits(data.rows, [binning], [(self.rule, 0)])
        edges = np.concatenate(binning.edges)
        trees = [
            tree._replace(
                threshold=edges[
                    fit.slot_offsets[tree.feature.clip(0)] + tree.threshold.clip(0)
                ]
            )
            for tree in grow_trees(
                blocks, fit, MAX_TREE_NODES.of(data.rows.sparkSession)
            )
        ]
        names = [data.names[position] for position in view.features]
        return TreeModel(
            trees, names=names, in_log_odds=isinstance(self.rule, BoostingConfig)
        )

    @classmethod
    def score_trials(cls, data: TrainingSet, trials: Sequence[Trial]) -> DataFrame:
        """Score all trials in the same passes. Those that differ only in their number of trees share a fit."""
        layouts = list(dict.fromkeys((view, learner.bins) for learner, view in trials))
        binnings = [data.binning(*layout) for layout in layouts]
        families: dict[tuple, dict[int, int]] = {}
        for index, (learner, view) in enumerate(trials):
            family = learner.rule._replace(n_trees=0), layouts.index(
                (view, learner.bins)
            )
            families.setdefault(family, {})[index] = learner.n_trees
        rules = [
            (rule._replace(n_trees=max(stops.values())), at)
            for (rule, at), stops in families.items()
        ]
        blocks, fits = _build_blocks_and_fits(data.rows, binnings, rules)
        fits = [
            fit._replace(stops=tuple(stops.values()))
            for fit, stops in zip(fits, families.values())
        ]
        outcomes = compute_held_out_confusion_counts(blocks, fits)
        rows = []
        for fit, stops in enumerate(families.values()):
            for index, n_trees in stops.items():
                tn, fn, fp, tp = outcomes[fit, n_trees].tolist()
                rows.append((index, tn, fp, fn, tp))
        return create_local_dataframe(
            data.rows.sparkSession, rows, TRIAL_OUTCOMES_SCHEMA
        )


def _build_blocks_and_fits(
    rows: DataFrame,
    binnings: Sequence[Binning],
    rules: Sequence[tuple[BoostingConfig | BaggingConfig, int]],
) -> tuple[RDD[Block], list[FitSpec]]:
    """The blocks of some binnings, and a fit for each rule on the binning of that index.

    Every task gets the decisions of all growing trees, so forests grow fewer at a time the larger they can become.
    """
    max_leaves = MAX_GROWING_LEAVES.of(rows.sparkSession)

    def paced(
        n_cells: Sequence[int],
    ) -> list[tuple[BoostingConfig | BaggingConfig, int]]:
        n_leaves = sum(
            min(n_cells[at], 2**rule.depth) if rule.depth else n_cells[at]
            for rule, at in rules
        )
        return [
            (rule.with_max_lanes(max(1, max_leaves // n_leaves)), at)
            for rule, at in rules
        ]

    def work_of(n_cells: Sequence[int]) -> int:
        return sum(rule.n_lanes * n_cells[at] for rule, at in paced(n_cells))

    blocks, sizes, n_cells = build_blocks(rows, binnings, work_of)
    return blocks, [
        FitSpec(rule, at, binnings[at].slot_offsets, sizes[at], n_cells[at])
        for rule, at in paced(n_cells)
    ]


@dataclass(eq=False)
class BoostedTrees(TreeLearner):
    """Second-order gradient boosting for log-loss, one tree per round. Label 1 weighs `positive_weight`.

    It samples neither rows nor features, so it needs no seed. The first tree includes the prior log-odds.

    A level takes one pass over the rows, so `overlap` trees share each pass, by default as many as the depth. A
    tree's upper splits are then chosen while the last few trees are unfinished; its lowest splits and all its leaf
    values see every earlier tree. With an overlap of 1 a tree waits for the last, at `depth` times the passes.
    """

    n_trees: int = 100
    depth: int = 6
    rate: float = 0.3
    positive_weight: float = 1.0
    l2: float = 1.0
    bins: int = DEFAULT_BINS
    overlap: int | None = None

    @property
    def rule(self) -> BoostingConfig:
        """The settings in the form that tasks get."""
        stride = -(-self.depth // (self.overlap or self.depth))
        return BoostingConfig(
            self.n_trees, self.depth, stride, self.rate, self.positive_weight, self.l2
        )


@dataclass(eq=False)
class RandomForest(TreeLearner):
    """Gini trees on bootstrap samples, choosing each split among a square root of the features."""

    n_trees: int = 100
    depth: int | None = None
    seed: int = SEED
    bins: int = DEFAULT_BINS

    @property
    def rule(self) -> BaggingConfig:
        """The settings in the form that tasks get."""
        return BaggingConfig(self.n_trees, self.depth, self.seed)


def compute_loss_by_round(
    model: TreeModel, encoded: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The mean log-`loss` of a boosted model cut to each `n_rounds`, within the groups `by`."""
    staged = with_copies(encoded).withColumn(
        "_totals", model.ensemble.running_totals(F.col("features"))
    )
    return (
        staged.selectExpr(
            *by, "label", "copies", "posexplode(_totals) AS (place, log_odds)"
        )
        .groupBy(*by, F.expr("place + 1 AS n_rounds"))
        .agg(
            F.expr(
                f"sum(copies * {log_loss('log_odds', 'label')}) / sum(copies) AS loss"
            )
        )
    )
