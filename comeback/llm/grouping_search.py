"""A grouping genetic algorithm for bin packing (Falkenauer, 1996): genes are whole bins, not single items.

A packing is an array that maps each item to its bin. Bin ids are contiguous and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

UNASSIGNED = -1

MAX_INJECTED_BINS = 6
MAX_MUTATED_BINS = 3


class Island:
    """A population of packings, sorted best first. Evolution is deterministic for a given random state."""

    def __init__(
        self,
        sizes: np.ndarray,
        capacity: int,
        packings: Sequence[np.ndarray],
        rng: np.random.Generator,
    ):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self._random = rng
        self._fewest_bins = bin_count_lower_bound(self.sizes, capacity)
        self.packings = self._ranked(packings)

    @property
    def is_solved(self) -> bool:
        """Whether the best packing has reached the lower bound on the number of bins."""
        return bool(self.packings) and self.packings[0].max() < self._fewest_bins

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)

    def evolve(self, population: int, generations: int) -> None:
        """Fill the population by randomised best-fit decreasing, then replace the worst packings with offspring."""
        for _ in range(population - len(self.packings)):
            if not self.is_solved:
                noise = (
                    self._random.uniform(0.8, 1.2, len(self.sizes))
                    if self.packings
                    else 1
                )
                initial_packing = self._best_fit(
                    np.full(len(self.sizes), UNASSIGNED), self.sizes * noise
                )
                self.packings = self._ranked([*self.packings, initial_packing])
        for _ in range(generations):
            if not self.is_solved:
                # Choose each parent by binary tournament selection.
                receiver, donor = self._random.integers(
                    len(self.packings), size=(2, 2)
                ).min(axis=1)
                child = self._mutate(
                    self.cross(self.packings[receiver], self.packings[donor])
                )
                child = self._best_fit(self._exchange(child), self.sizes)
                self.packings = self._ranked([*self.packings, child])[:population]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fuller bins and remove the receiver's bins that overlap them."""
        loads = self._loads(donor)
        injected_bins = self._some(
            (loads >= np.median(loads)).nonzero()[0], MAX_INJECTED_BINS
        )
        is_moved = np.isin(donor, injected_bins)
        child = np.where(np.isin(receiver, receiver[is_moved]), UNASSIGNED, receiver)
        child[is_moved] = receiver.max() + 1 + donor[is_moved]
        return _renumber_bins(child)

    def _mutate(self, bins: np.ndarray) -> np.ndarray:
        """Unassign the items in the least loaded bin and in a few random bins."""
        loads = self._loads(bins)
        removed_bins = [
            loads.argmin(),
            *self._some(np.arange(len(loads)), MAX_MUTATED_BINS),
        ]
        return _renumber_bins(np.where(np.isin(bins, removed_bins), UNASSIGNED, bins))

    def _exchange(self, bins: np.ndarray) -> np.ndarray:
        """Swap unassigned items for smaller assigned ones where they fit, as smaller items are easier to reinsert."""
        free_space = self.capacity - self._loads(bins)
        assigned = (bins != UNASSIGNED).nonzero()[0]
        candidates = assigned[free_space[bins[assigned]] > 0]
        candidate_bins = bins[candidates]
        candidate_sizes = self.sizes[candidates]
        for item in self._displaced(bins, self.sizes):
            while len(candidates):
                gains = self.sizes[item] - candidate_sizes
                gains *= gains <= free_space[candidate_bins]
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                free_space[candidate_bins[best]] -= gains[best]
                bins[item], bins[candidates[best]] = candidate_bins[best], UNASSIGNED
                candidate_sizes[best], candidates[best], item = (
                    self.sizes[item],
                    item,
                    candidates[best],
                )
        return bins

    def _best_fit(self, bins: np.ndarray, priority: np.ndarray) -> np.ndarray:
        """Place each unassigned item in the tightest bin that fits it, opening a new bin if none does."""
        free_space = (self.capacity - self._loads(bins)).tolist()
        open_bins = sorted(
            (free, bin_id) for bin_id, free in enumerate(free_space) if free
        )
        n_bins = len(free_space)
        items = self._displaced(bins, priority)
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            index = bisect_left(open_bins, (size, 0))
            free, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            if free > size:
                insort(open_bins, (free - size, bin_id))
        return bins

    def _ranked(self, packings: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Sort and deduplicate packings by cost, which keeps the population diverse."""
        by_cost = {
            self.cost(bins): bins for bins in sorted(packings, key=np.ndarray.tobytes)
        }
        return [by_cost[cost] for cost in sorted(by_cost)]

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.sizes)[1:].astype(np.int64)

    def _some(self, choices: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.choice(choices, self._random.integers(1, max_count + 1))

    @staticmethod
    def _displaced(bins: np.ndarray, priority: np.ndarray) -> np.ndarray:
        items = (bins == UNASSIGNED).nonzero()[0]
        return items[np.argsort(-priority[items], kind="stable")]


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins (Martello and Toth, 1990).

    Each item larger than half the capacity needs its own bin. For each size threshold, small items at or above it
    can only share those bins that have at least that much free space. Any remaining volume needs additional bins.
    """
    is_large = 2 * sizes > capacity
    small = np.sort(sizes[~is_large])
    free = np.sort(capacity - sizes[is_large])
    thresholds = np.unique(small)
    volume, free_space = (
        arr.sum() - np.append(0, arr.cumsum())[arr.searchsorted(thresholds)]
        for arr in (small, free)
    )
    return len(free) + -(-int((volume - free_space).max(initial=0)) // capacity)


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    is_used = np.bincount(bins + 1)[1:] > 0
    return np.append(is_used.cumsum() - 1, UNASSIGNED)[bins]
