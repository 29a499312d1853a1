"""Grow trees level-wise for many fits at once, with one Spark pass over the blocks of binned data per level.

The data stays partitioned regardless of size. Each pass sends the latest splits to the executors, each block builds
histograms by open node and feature bin, and only those histograms are merged. Blocks are an RDD because each carries
state arrays between passes. That state is checkpointed every few levels, so losing an executor only requires
recomputing those levels for its blocks.
"""

from __future__ import annotations

import operator
import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD, cloudpickle

from comeback.ml.binning import Block, count_blocks
from comeback.ml.levels import (
    CLOSED,
    BaggingConfig,
    FitSpec,
    Moves,
    FitState,
    Splits,
    Sums,
    find_best_splits,
    narrowed,
    splitmix64,
)
from comeback.ml.trees import LEAF, Tree, validate_node_count

LEVELS_PER_CHECKPOINT = 10

# Number of nodes whose histograms are merged and searched for splits together.
NODES_PER_GROUP = 4_096

# Maximum histogram entries collected to the driver across all passes of a run (about 100 MB), which lets small fits
# avoid shuffles. Beyond that, executors merge the histograms and return only the splits. Both paths give the same result.
MAX_COLLECTED_SUMS = 3_000_000

_NEVER = np.iinfo(np.int32).max

# Only one driver thread searches for splits at a time, since concurrent searches would just contend for the GIL.
_SPLIT_SEARCH_LOCK = threading.Lock()


def grow_trees(blocks: RDD[Block], fit: FitSpec, max_nodes: int) -> list[Tree]:
    """Grow the trees of one fit, with bin indices as thresholds. Fail as soon as they exceed `max_nodes`."""
    frontier = _Frontier(fit, _NodeTable(max_nodes))
    _grow(blocks, [frontier])
    return frontier.table.trees()


def compute_held_out_confusion_counts(
    blocks: RDD[Block], fits: Sequence[FitSpec]
) -> dict[tuple[int, int], np.ndarray]:
    """Return held-out tn, fn, fp and tp, keyed by fit index and tree count, without collecting the trees."""

    def get_confusion_counts(state: Mapping[int, FitState]) -> list:
        return [
            ((index, n_trees), counts)
            for index, fit_state in state.items()
            for n_trees, counts in fit_state.outcomes.items()
        ]

    final_states = _grow(blocks, [_Frontier(fit) for fit in fits])
    return final_states.flatMap(get_confusion_counts).reduceByKey(np.add).collectAsMap()


def _grow(
    blocks: RDD[Block], frontiers: Sequence[_Frontier]
) -> RDD[dict[int, FitState]]:
    """Run passes until no fit has an open node, and return each block's final state keyed by fit index."""
    fits = [frontier.fit for frontier in frontiers]
    states = blocks.map(
        lambda block: {
            i: fit.begin(block)
            for i, fit in enumerate(fits)
            if fit.binning == block.binning
        }
    )
    apply_splits, build_histograms, choose_splits = map(
        _Pickled, (_apply_pending_splits, _grouped_sums, _choose_splits)
    )
    pending = [
        _Pickled(
            {index: frontier.advance([]) for index, frontier in enumerate(frontiers)}
        )
    ]
    pickled_fits, n_collected = _Pickled(fits), 0
    while growing := {
        index: frontier
        for index, frontier in enumerate(frontiers)
        if len(frontier.tree)
    }:
        if len(pending) >= LEVELS_PER_CHECKPOINT or not states.is_checkpointed:
            states = _checkpoint_states(states.map(apply_splits.given(pending)))
            pending = []
        histograms = states.flatMap(build_histograms.given(pending, set(growing)))
        node_keys = {index: frontier.keys for index, frontier in growing.items()}
        max_entries = sum(
            count_blocks(frontier.fit.n_cells)
            * len(frontier.tree)
            * frontier.fit.slot_offsets[-1]
            for frontier in growing.values()
        )
        if n_collected + max_entries <= MAX_COLLECTED_SUMS:
            partial_histograms = histograms.collect()
            n_collected += sum(len(keys) for _, (keys, _) in partial_histograms)
            with _SPLIT_SEARCH_LOCK:
                best_splits = _choose_splits(fits, node_keys, partial_histograms)
        else:
            shuffled_histograms = histograms.partitionBy(states.getNumPartitions())
            best_splits = shuffled_histograms.mapPartitions(
                choose_splits.given(pickled_fits, node_keys)
            ).collect()
        splits_by_fit: dict[int, list[Splits]] = {index: [] for index in growing}
        for index, split_fields in best_splits:
            splits_by_fit[index].append(Splits(*split_fields))
        pending = [
            *pending,
            _Pickled(
                {
                    index: frontier.advance(splits_by_fit[index])
                    for index, frontier in growing.items()
                }
            ),
        ]
    return states.map(apply_splits.given(pending))


class _Pickled:
    """Wrapper that serialises a value once for reuse across passes. Tasks deserialise it as the original value."""

    def __init__(self, value):
        self._data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._data,)

    def given(self, *args) -> Callable:
        """Bind leading arguments to the wrapped function. The result is callable only once deserialised in a task."""
        return partial(operator.call, self, *args)


def _checkpoint_states(states: RDD) -> RDD:
    """Checkpoint the states to shared storage, caching them temporarily so Spark does not compute them twice."""
    states.persist().checkpoint()
    states.count()
    return states.unpersist()


def _apply_pending_splits(
    pending: Sequence[Mapping[int, Moves]], state: dict[int, FitState]
) -> dict[int, FitState]:
    for level_moves in pending:
        for index in state.keys() & level_moves.keys():
            state[index].follow(level_moves[index])
    return state


def _grouped_sums(
    pending: Sequence[Mapping[int, Moves]],
    growing: set[int],
    state: dict[int, FitState],
) -> Iterator[tuple[tuple[int, int], tuple]]:
    """Apply pending splits and yield a block's partial histograms, keyed by fit index and node group."""
    _prime_allocator()
    for index in growing.intersection(_apply_pending_splits(pending, state)):
        keys, values = state[index].sums()
        group_ids = keys // (NODES_PER_GROUP * state[index].fit.slot_offsets[-1])
        for start, stop in pairwise(
            np.diff(group_ids, prepend=-1, append=-1).nonzero()[0]
        ):
            yield (index, int(group_ids[start])), (
                narrowed(keys[start:stop]),
                narrowed(values[:, start:stop]),
            )


def _choose_splits(
    fits: Sequence[FitSpec], node_keys: Mapping, parts: Iterable[tuple]
) -> list[tuple[int, tuple]]:
    """Incrementally merge partial histograms by node group, and return the fields of each group's best splits."""
    _prime_allocator()
    merged: dict[tuple[int, int], Sums] = {}
    for group_key, arrays in parts:
        histogram = Sums(*(array.astype(np.int64) for array in arrays))
        merged[group_key] = (
            merged[group_key].plus(histogram) if group_key in merged else histogram
        )
    return [
        (
            index,
            tuple(
                map(
                    narrowed, find_best_splits(fits[index], histogram, node_keys[index])
                )
            ),
        )
        for (index, _), histogram in merged.items()
    ]


def _prime_allocator() -> None:
    """Allocate and free a large array so glibc keeps smaller ones for reuse. Otherwise page faults take half of a pass."""
    np.empty(16 << 20, np.uint8)


class _Frontier:
    """Tracks the open nodes of one fit: each node's `tree` and, for forests, its random key. `table` stores the model."""

    def __init__(self, fit: FitSpec, table: _NodeTable | None = None):
        self.fit, self.table = fit, table
        self.tree = np.zeros(0, np.int64)
        self.keys = (
            np.zeros(0, np.uint64) if isinstance(fit.rule, BaggingConfig) else None
        )
        self._first_level = np.zeros(fit.rule.n_trees, np.int64)
        self._level = self._n_begun = self._n_finished = 0

    def advance(self, level_splits: Sequence[Splits]) -> Moves:
        """Apply a level's splits, close the finished leaves, and start the next scheduled trees.

        In boosting, an unsplit node is carried forward as its own child and stays open until its tree's last level,
        so all of a tree's leaf values are fitted to the residuals of all earlier trees. In a forest, a batch of trees
        starts only after the previous batch finishes.
        """
        config = self.fit.rule
        feature, threshold, total_sums, left_sums = self._by_node(level_splits)
        is_split = feature != LEAF
        first_child = np.cumulative_sum(1 + is_split, include_initial=True)
        parent = np.arange(len(is_split)).repeat(1 + is_split)
        side = np.arange(len(parent)) - first_child[parent]
        child_sums = (
            np.where(
                side,
                (total_sums - left_sums)[:, parent],
                np.where(is_split, left_sums, total_sums)[:, parent],
            )
            * self.fit.unit
        )

        tree_ids = self.tree[parent]
        is_leaf = self._level - self._first_level[tree_ids] == config.depth
        if isinstance(config, BaggingConfig):
            is_leaf |= (
                ~is_split[parent]
                | (child_sums[0] == 0)
                | (child_sums[0] == child_sums[1])
            )
        leaf_output = (
            is_leaf
            * config.rate
            * child_sums[0]
            / np.maximum(child_sums[1] + config.l2, self.fit.unit)
        )

        n_open = int((~is_leaf).sum())
        if isinstance(config, BaggingConfig):
            n_started = (
                self._n_begun
                if n_open
                else min(config.n_trees, self._n_begun + config.n_lanes)
            )
        else:
            n_started = min(config.n_trees, self._level // config.stride + 1)
        new_tree_ids = np.arange(self._n_begun, n_started)
        self._first_level[new_tree_ids] = self._level
        if self.table is not None:
            value = leaf_output + (tree_ids == 0) * config.prior(self.fit.sizes)
            self.table.add_level(
                feature, threshold, is_leaf, value, child_sums[-1], new_tree_ids
            )
        if isinstance(config, BaggingConfig):
            root_keys = splitmix64(
                np.full(len(new_tree_ids), config.seed, np.uint64), new_tree_ids
            )
            self.keys = np.append(
                splitmix64(self.keys[parent], side)[~is_leaf], root_keys
            )
        self.tree = np.append(tree_ids[~is_leaf], new_tree_ids)
        n_finished = self.tree.min(initial=n_started)
        reached_stops = tuple(
            stop for stop in self.fit.stops if self._n_finished < stop <= n_finished
        )
        self._level, self._n_begun, self._n_finished = (
            self._level + 1,
            n_started,
            n_finished,
        )
        return Moves(
            np.append(feature.clip(0), 0).astype(np.int32),
            np.append(np.where(is_split, threshold, _NEVER), _NEVER).astype(np.int32),
            first_child,
            np.append(np.where(is_leaf, CLOSED, (~is_leaf).cumsum() - 1), CLOSED),
            np.append(leaf_output, 0),
            {
                tree_id % config.n_lanes: n_open + offset
                for offset, tree_id in enumerate(new_tree_ids.tolist())
            },
            reached_stops,
        )

    def _by_node(self, level_splits: Sequence[Splits]) -> tuple[np.ndarray, ...]:
        """Return the split fields as arrays indexed by node. A node with no rows is an empty leaf."""
        feature, threshold = np.full((2, len(self.tree)), LEAF)
        total_sums, left_sums = np.zeros(
            (2, len(level_splits[0].whole) if level_splits else 2, len(self.tree)),
            np.int64,
        )
        for splits in level_splits:
            (
                feature[splits.node],
                threshold[splits.node],
                total_sums[:, splits.node],
                left_sums[:, splits.node],
            ) = splits[1:]
        return feature, threshold, total_sums, left_sums


class _NodeTable:
    """Stores a model's nodes during training, numbered across all trees in creation order."""

    def __init__(self, max_nodes: int):
        self._max_nodes = max_nodes
        self._open = self._tree_of = np.zeros(0, np.int64)
        self._splits: list[tuple[np.ndarray, ...]] = []
        self._leaves: list[tuple[np.ndarray, ...]] = []

    def add_level(
        self,
        feature: np.ndarray,
        threshold: np.ndarray,
        is_leaf: np.ndarray,
        value: np.ndarray,
        cover: np.ndarray,
        new_tree_ids: np.ndarray,
    ) -> None:
        """Record the open nodes' splits, the children that become leaves, and the roots of new trees."""
        is_split = feature != LEAF
        n_existing = len(self._tree_of)
        validate_node_count(
            n_existing + 2 * is_split.sum() + len(new_tree_ids), self._max_nodes
        )
        new_node_ids = n_existing + np.arange(2 * is_split.sum())
        children = self._open.repeat(1 + is_split)
        children[is_split.repeat(1 + is_split)] = new_node_ids
        self._splits.append(
            (
                self._open[is_split],
                feature[is_split],
                threshold[is_split],
                new_node_ids[::2],
            )
        )
        self._leaves.append((children[is_leaf], value[is_leaf], cover[is_leaf]))
        self._tree_of = np.concatenate(
            [self._tree_of, self._tree_of[self._open[is_split]].repeat(2), new_tree_ids]
        )
        self._open = np.append(
            children[~is_leaf],
            n_existing + len(new_node_ids) + np.arange(len(new_tree_ids)),
        )

    def trees(self) -> list[Tree]:
        """Build the finished trees. An internal node's cover is the sum of its children's covers."""
        feature, threshold, left_child = np.full((3, len(self._tree_of)), LEAF)
        value, cover = np.zeros((2, len(self._tree_of)))
        for nodes, values, covers in self._leaves:
            value[nodes], cover[nodes] = values, covers
        for nodes, features, thresholds, left_ids in reversed(self._splits):
            feature[nodes], threshold[nodes], left_child[nodes] = (
                features,
                thresholds,
                left_ids,
            )
            cover[nodes] = cover[left_ids] + cover[left_ids + 1]
        trees = []
        for nodes in np.split(
            self._tree_of.argsort(kind="stable"),
            np.bincount(self._tree_of).cumsum()[:-1],
        ):
            left = nodes.searchsorted(left_child[nodes])
            trees.append(
                Tree(
                    feature[nodes],
                    threshold[nodes],
                    left,
                    left + 1,
                    cover[nodes],
                    value[nodes],
                )
            )
        return trees
