"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes (Baier, 2016).

The algorithm processes groups sequentially, so it cannot be vectorized within one text. Instead, it is vectorized
across thousands of short texts, called lanes: each step processes the next group of every lane.

A group is a range of slots in the suffix array, identified by its first slot. A sentinel smaller than any byte is
inserted before each lane and after the last one. A sentinel's slot equals its position.
"""

from __future__ import annotations

import numpy as np

from comeback.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each lane's suffix array, concatenated, as positions in `data`. Suffixes end at the lane boundary."""
    sentinels = offsets + np.arange(len(offsets))
    lane_ids = offsets_to_segment_ids(np.append(sentinels, sentinels[-1] + 1))
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0)
    group_ids, prefix_end = _group_by_lyndon_prefix(lane_ids * 257 + symbols, sentinels)
    order = _order_within_groups(group_ids, prefix_end, sentinels)
    return np.delete(order - lane_ids - 1, sentinels)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group and the end of its longest Lyndon prefix, where the next smaller suffix starts.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. `previous` links
    the unprocessed positions, so for a member of the highest group it points to the previous smaller suffix. That
    parent's prefix is extended by the members that follow it, which ranks it above the rest of its own group.
    """
    groups = _SuffixGroups(symbols)
    previous = np.arange(len(symbols)) - 1
    prefix_end = np.arange(len(symbols)) + 1
    is_text = np.ones(len(symbols), dtype=bool)
    is_text[sentinels] = False
    group_end = sentinels[1:]
    while len(group_end := group_end[is_text[group_end - 1]]):
        group_start = groups.of[groups.order[group_end - 1]]
        members = np.sort(
            groups.order[concat_ranges(group_start, group_end - group_start)]
        )
        runs = np.append(
            np.append(True, previous[members[1:]] != members[:-1]), True
        ).nonzero()[0]
        parents = previous[members[runs[:-1]]]
        ends = prefix_end[members[runs[1:] - 1]]
        prefix_end[parents], previous[ends] = ends, parents
        is_text_parent = is_text[parents]
        groups.lift(parents[is_text_parent], (runs[1:] - runs[:-1])[is_text_parent])
        group_end = group_start
    return groups.of, prefix_end


class _SuffixGroups:
    """Suffixes listed by group in `order`, unsorted within groups. `of` and `slot` map each to its group and slot."""

    def __init__(self, symbols: np.ndarray):
        self.order = symbols.argsort()
        boundaries = run_offsets(symbols[self.order])
        self.of, self.slot, self.size = np.zeros((3, len(symbols)), dtype=np.int64)
        self.of[self.order] = boundaries[:-1].repeat(np.diff(boundaries))
        self.slot[self.order] = np.arange(len(symbols))
        self.size[boundaries[:-1]] = np.diff(boundaries)

    def lift(self, parents: np.ndarray, n_children: np.ndarray) -> None:
        """Split parents into new groups at the end of their current groups, in ascending order of child count."""
        sort_order = (self.of[parents] * len(self.of) + n_children).argsort()
        parents = parents[sort_order]
        n_children = n_children[sort_order]
        old_groups = self.of[parents]
        old_slots = self.slot[parents]
        boundaries = run_offsets(old_groups)
        source_groups = old_groups[boundaries[:-1]]
        n_moved = boundaries[1:] - boundaries[:-1]
        self.size[source_groups] -= n_moved
        new_slots = concat_ranges(source_groups + self.size[source_groups], n_moved)

        # Swap any non-parent suffixes in the target slots into the slots vacated by the parents.
        self.slot[parents] = -1
        occupants = self.order[new_slots]
        displaced = occupants[self.slot[occupants] >= 0]
        free_slots = old_slots[old_slots < old_groups + self.size[old_groups]]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[new_slots], self.slot[parents] = parents, new_slots

        boundaries = run_offsets(old_groups, n_children)
        new_groups = new_slots[boundaries[:-1]]
        sizes = boundaries[1:] - boundaries[:-1]
        self.of[parents], self.size[new_groups] = new_groups.repeat(sizes), sizes


def _order_within_groups(
    group_ids: np.ndarray, prefix_end: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Sort each group by induced sorting: suffixes with the same Lyndon prefix are ordered by the suffix after it.

    Scan slots in ascending order. At each suffix, put those whose prefix ends there in their group's next free slot.
    """
    text_positions = np.delete(np.arange(len(group_ids)), sentinels)
    dependents = text_positions[prefix_end[text_positions].argsort()]
    n_dependents = np.bincount(prefix_end[text_positions], minlength=len(group_ids))
    dependent_offsets = lengths_to_offsets(n_dependents)
    order = np.arange(len(group_ids))
    next_free = np.arange(len(group_ids))
    slot = sentinels[:-1]
    lane_end = sentinels[1:]
    current = sentinels[1:]
    while len(current):
        induced = dependents[
            concat_ranges(dependent_offsets[current], n_dependents[current])
        ]
        target_groups = group_ids[induced]
        order[next_free[target_groups]] = induced
        next_free[target_groups] += 1
        has_next = slot + 1 < lane_end
        slot = slot[has_next] + 1
        lane_end = lane_end[has_next]
        current = order[slot]
    return order
