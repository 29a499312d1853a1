"""Level-wise tree growth: per-block histogram aggregation and split finding on the merged histograms.

A leaf's value is sum(target) / (sum(weight) + l2). With gradients and Hessians this is a Newton step (Chen and
Guestrin, 2016); with positive and total row counts it minimises Gini impurity. Sums are fixed-point integers, so
the result does not depend on the order in which blocks are merged.

A cell is a group of rows with the same binned features, a slot is a bin's index in the flattened histogram, and
a lane holds one of the trees being grown concurrently.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from comeback.ml.binning import Block
from comeback.ml.trees import LEAF
from comeback.operators.splitting import ClassCounts

MIN_GAIN = 1e-6
MIN_CHILD_WEIGHT = 1.0

# Sentinel node ID for a cell that has reached a leaf or whose tree has not started.
CLOSED = -1


class BoostingConfig(NamedTuple):
    """Gradient boosting config for log-loss. A tree starts every `stride` levels and grows for `depth` levels."""

    n_trees: int
    depth: int
    stride: int
    rate: float
    positive_weight: float
    l2: float

    @property
    def n_lanes(self) -> int:
        """The number of trees grown concurrently."""
        return -(-self.depth // self.stride)

    def prior(self, class_counts: ClassCounts) -> float:
        """Return the initial log-odds, based on the weighted class counts."""
        weighted_positives = class_counts.positive * self.positive_weight
        base_rate = min(
            max(
                weighted_positives / (weighted_positives + class_counts.negative), 1e-9
            ),
            1 - 1e-9,
        )
        return math.log(base_rate / (1 - base_rate))

    def with_max_lanes(self, max_lanes: int) -> BoostingConfig:
        """Return the config unchanged, because limiting the overlap of boosted trees would change the model."""
        return self


class BaggingConfig(NamedTuple):
    """Config for bootstrapped Gini trees grown in `n_waves` batches. Each depends only on the seed and its index."""

    n_trees: int
    depth: int | None
    seed: int
    n_waves: int = 1

    rate = positive_weight = 1.0
    l2 = 0.0

    @property
    def n_lanes(self) -> int:
        """The number of trees grown concurrently."""
        return -(-self.n_trees // self.n_waves)

    def prior(self, class_counts: ClassCounts) -> float:
        """Return 0, because a forest adds no base score to its leaf probabilities."""
        return 0.0

    def with_max_lanes(self, max_lanes: int) -> BaggingConfig:
        """Return a config that grows the same forest in the fewest batches of at most `max_lanes` trees."""
        return self._replace(n_waves=-(-self.n_trees // max_lanes))


class FitSpec(NamedTuple):
    """A model to fit on the blocks of one binning. Held-out rows are evaluated at each tree count in `stops`."""

    rule: BoostingConfig | BaggingConfig
    binning: int
    slot_offsets: np.ndarray
    sizes: ClassCounts
    n_cells: int
    stops: tuple[int, ...] = ()

    @property
    def unit(self) -> float:
        """The fixed-point scale: the smallest power of two that keeps every sum exact in a double, or 1 for forests."""
        if isinstance(self.rule, BaggingConfig):
            return 1.0
        return 2.0 ** (
            math.ceil(math.log2(self.sizes.total * max(self.rule.positive_weight, 1)))
            - 50
        )

    def begin(self, block: Block) -> FitState:
        """Create the initial training state for a block."""
        return (
            _BaggingState if isinstance(self.rule, BaggingConfig) else _BoostingState
        )(self, block)


class Moves(NamedTuple):
    """One level's split decisions. A node routes a cell to `first_child`, or to the next child if above `threshold`.

    A child is either a node of the next level or a `CLOSED` leaf that adds its `output`. Each array ends with a no-op
    entry for closed cells. `roots` maps each lane that starts a tree to its root node, and `due` lists the tree
    counts to evaluate at this level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray
    next_node: np.ndarray
    output: np.ndarray
    roots: dict[int, int]
    due: tuple[int, ...]


class Sums(NamedTuple):
    """A sparse histogram with sorted keys `node * n_slots + slot` and one row of `values` per statistic."""

    keys: np.ndarray
    values: np.ndarray

    def plus(self, other: Sums) -> Sums:
        """Merge two histograms, summing their values by key."""
        return _sum_by_key(
            np.append(self.keys, other.keys), np.hstack([self.values, other.values])
        )


class Splits(NamedTuple):
    """The best split per node: its `feature` or `LEAF`, the last bin on the left, and parent and left-child sums."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    whole: np.ndarray
    left: np.ndarray


class FitState(ABC):
    """Per-block state of one fit: each cell's node and accumulated leaf outputs by lane, and the confusion counts."""

    def __init__(self, fit: FitSpec, block: Block):
        self.fit, self.block = fit, block
        self.nodes = np.full((fit.rule.n_lanes, len(block.bins)), CLOSED)
        self.totals = np.zeros(self.nodes.shape)
        self.outcomes: dict[int, np.ndarray] = {}

    def follow(self, decisions: Moves) -> None:
        """Route each cell to its child node, and record tn, fn, fp and tp for each tree count in `decisions.due`."""
        bins = self.block.bins
        feature_bin = bins.take(
            decisions.feature.take(self.nodes) + np.arange(0, bins.size, bins.shape[1])
        )
        child = decisions.first_child.take(self.nodes) + (
            feature_bin > decisions.threshold.take(self.nodes)
        )
        self.nodes = decisions.next_node.take(child)
        self.totals += decisions.output.take(child)
        for n_trees in decisions.due:
            predictions = self._predictions(n_trees)
            self.outcomes[n_trees] = np.append(
                ~predictions @ self.block.held_out, predictions @ self.block.held_out
            )
        if decisions.roots:
            self._begin_trees(decisions.roots)

    def sums(self) -> Sums:
        """Build this block's partial histogram for all open nodes. Hyperparameter search skips the unused cover."""
        fit = self.fit
        block = self.block
        n_slots = self.fit.slot_offsets[-1]
        stats = np.rint(self._statistics()[: 2 if fit.stops else None] / fit.unit)
        # Summing closed and zero-weight cells into a dummy leading node is faster than filtering them out.
        key_offsets = (self.nodes - CLOSED) * stats.any(axis=0) * n_slots
        entry_keys = key_offsets.take(block.entry_cell, axis=1) + block.entry_slot
        entry_stats = (
            np.broadcast_to(values.take(block.entry_cell, axis=1), entry_keys.shape)
            for values in stats
        )
        keys, sums = _sum_by_key(entry_keys, entry_stats)
        start = keys.searchsorted(n_slots)
        return Sums(keys[start:] - n_slots, sums[:, start:])

    def _begin_trees(self, roots: dict[int, int]) -> None:
        for lane, root in roots.items():
            self.nodes[lane] = root

    @abstractmethod
    def _statistics(self) -> np.ndarray:
        """Return the values to aggregate, indexed by statistic, lane and cell."""

    @abstractmethod
    def _predictions(self, n_trees: int) -> np.ndarray:
        """Return a mask of cells predicted positive by the first `n_trees`, the last of which has just finished."""


class _BoostingState(FitState):
    """Boosting state. All lanes share each cell's target, weight and cover, computed from the completed trees."""

    def _statistics(self) -> np.ndarray:
        config = self.fit.rule
        train_counts = self.block.training
        prob = np.exp(
            -np.logaddexp(0, -config.prior(self.fit.sizes) - self.totals.sum(axis=0))
        )
        weighted_positives = train_counts[:, 1] * config.positive_weight
        cover = train_counts[:, 0] + weighted_positives
        return np.array(
            [weighted_positives - cover * prob, cover * prob * (1 - prob), cover]
        )[:, None]

    def _predictions(self, n_trees: int) -> np.ndarray:
        return self.fit.rule.prior(self.fit.sizes) + self.totals.sum(axis=0) > 0


class _BaggingState(FitState):
    """Bagging state. Each lane has its own Poisson bootstrap sample, stored as positive and total counts per cell.

    Each batch of trees continues the previous batch's random stream, and its first lane starts from the total of all
    earlier trees. This keeps both the samples and the summation order independent of the number of batches.
    """

    def __init__(self, fit: FitSpec, block: Block):
        super().__init__(fit, block)
        self._random = np.random.default_rng([fit.rule.seed, block.number])
        self._drawn = np.zeros((2, *self.nodes.shape), np.int8)
        self._n_earlier = self._n_begun = 0

    def _begin_trees(self, roots: dict[int, int]) -> None:
        super()._begin_trees(roots)
        self._n_earlier, self._n_begun = self._n_begun, self._n_begun + len(roots)
        self.totals[0], self.totals[1:] = self.totals.sum(axis=0), 0
        train_counts = self.block.training
        n_lanes = len(self.nodes)
        has_rows = train_counts > 0
        sample_counts = np.zeros((n_lanes, *train_counts.shape), np.int64)
        sample_counts[:, has_rows] = self._random.poisson(
            train_counts[has_rows], (n_lanes, has_rows.sum())
        )
        self._drawn = narrowed(
            np.array(
                [sample_counts[..., 1], sample_counts[..., 0] + sample_counts[..., 1]]
            )
        )

    def _statistics(self) -> np.ndarray:
        return self._drawn

    def _predictions(self, n_trees: int) -> np.ndarray:
        return self.totals[: n_trees - self._n_earlier].sum(axis=0) / n_trees > 0.5


def find_best_splits(
    fit: FitSpec, histogram: Sums, node_seeds: np.ndarray | None
) -> Splits:
    """Find each node's best split in a fully merged histogram. With `node_seeds`, subsample features per node."""
    node = histogram.keys // fit.slot_offsets[-1]
    slot = histogram.keys - node * fit.slot_offsets[-1]
    is_total = slot == 0
    node_idx = is_total.cumsum() - 1
    parent = histogram.values.compress(is_total, axis=1)
    feature = np.arange(len(fit.slot_offsets) - 1).repeat(np.diff(fit.slot_offsets))[
        slot
    ]
    # Each slot is a candidate split that sends it and the feature's remaining slots to the right child.
    is_first = is_total | np.roll(is_total, 1) | (feature != np.roll(feature, 1))
    last_idx = np.append(is_first[1:], True).nonzero()[0][is_first.cumsum() - 1]
    prefix_sums = histogram.values.cumsum(axis=1)
    right = prefix_sums.take(last_idx, axis=1) - prefix_sums + histogram.values
    left = parent.take(node_idx, axis=1) - right

    valid = (np.minimum(left[1], right[1]) >= MIN_CHILD_WEIGHT / fit.unit).nonzero()[0]
    if node_seeds is not None:
        # Try sqrt(n_features) features in random order, and continue past that only until a valid split is found.
        n_features = len(fit.slot_offsets) - 1
        feature_ranks = splitmix64(
            node_seeds[node[is_total], None], np.arange(n_features) + 2
        ).argsort(axis=1)
        rank = feature_ranks[node_idx[valid], feature[valid]]
        min_rank = np.full(len(feature_ranks), n_features)
        np.minimum.at(min_rank, node_idx[valid], rank)
        valid = valid[
            rank <= np.maximum(min_rank, math.isqrt(n_features) - 1)[node_idx[valid]]
        ]

    def score(stats: np.ndarray) -> np.ndarray:
        return (stats[0] * fit.unit) ** 2 / (stats[1] * fit.unit + fit.rule.l2)

    gain = (
        score(left.take(valid, axis=1))
        + score(right.take(valid, axis=1))
        - score(parent)[node_idx[valid]]
    )
    best_gain = np.full(parent.shape[1], MIN_GAIN)
    best = is_total.nonzero()[0]
    np.maximum.at(best_gain, node_idx[valid], gain)
    best_candidates = valid[gain == best_gain[node_idx[valid]]]
    np.maximum.at(best, node_idx[best_candidates], best_candidates)
    first_slot = fit.slot_offsets[feature[best]]
    midpoint = (
        np.where(is_first[best], first_slot, slot[best - 1]) + slot[best]
    ) // 2 - first_slot
    return Splits(
        node[best],
        np.where(is_total[best], LEAF, feature[best]),
        midpoint,
        parent,
        left[:, best],
    )


def splitmix64(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Generate deterministic pseudorandom 64-bit integers from each seed and step using SplitMix64."""
    state = seeds + (steps.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return state ^ state >> 31


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast integers to a small signed dtype that fits them all, to reduce storage and transfer size."""
    return numbers.astype(np.min_scalar_type(-1 - np.abs(numbers).max(initial=0)))


def _sum_by_key(keys: np.ndarray, stats: Iterable[np.ndarray]) -> Sums:
    """Sum each integer-valued statistic by key."""
    unique_keys, inverse = _unique_with_inverse(keys.ravel())
    return Sums(
        unique_keys,
        np.array([np.bincount(inverse, values.ravel()) for values in stats], np.int64),
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique keys and inverse indices like `np.unique`, using a faster lookup table when keys are dense."""
    if keys.max(initial=0) >= 32 * len(keys):
        return np.unique(keys, return_inverse=True)
    is_present = np.zeros(keys.max() + 1, dtype=bool)
    lookup = np.empty(keys.max() + 1, np.int32)
    is_present[keys] = True
    unique_keys = is_present.nonzero()[0]
    lookup[unique_keys] = np.arange(len(unique_keys))
    return unique_keys, lookup[keys]
