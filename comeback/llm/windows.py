"""Fixed-length sliding windows over byte strings: anchor (minimizer) selection and first-occurrence detection."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from comeback.llm.arrays import offsets_to_segment_ids, run_offsets
from comeback.llm.suffix_sorting import build_suffix_arrays

_MULTIPLIER = 0x9E3779B97F4A7C15

# When computing each window's minimum hash, the low bits of a hash store its position.
_POSITION_BITS = np.uint64((1 << 24) - 1)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with its string's index and the range [start, stop) of window starts in it."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def split_into_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[WindowRuns, np.ndarray, np.ndarray]:
    """Return runs of windows that share an anchor, each run's anchor hash, and whether the anchor repeats in the run.

    A window's anchor is its minimum-hash substring of length `anchor_length` (winnowing; Schleimer et al., 2003), so
    identical windows have the same anchor regardless of position. Every string must be at least `window` bytes long.
    """
    hashes = _substring_hashes(data, anchor_length)
    min_hashes = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor_length + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
    is_run_start[offsets[:-1]] = True
    starts = is_run_start.nonzero()[0]
    row = offsets.searchsorted(starts, "right") - 1
    last_stops = offsets[1:] - window + 1
    in_bounds = starts < last_stops[row]
    starts, row = starts[in_bounds], row[in_bounds]
    anchors = hashes[min_hashes[starts] & _POSITION_BITS].view(np.int64)

    boundaries = run_offsets(row, anchors)
    starts = starts[boundaries[:-1]]
    row = row[boundaries[:-1]]
    anchors = anchors[boundaries[:-1]]
    stops = np.minimum(np.append(starts[1:], len(data)), last_stops[row])
    return (
        WindowRuns(row, starts - offsets[row], stops - offsets[row]),
        anchors,
        np.diff(boundaries) > 1,
    )


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, lane_offsets: np.ndarray, window: int
) -> WindowRuns:
    """Return the first occurrence of each distinct window per lane. `lane_offsets` index strings, not bytes.

    Identical windows are adjacent in the lane's suffix array after dropping positions with no room for a full window.
    """
    row = offsets_to_segment_ids(offsets)
    order = build_suffix_arrays(data, offsets[lane_offsets])
    order = order[order + window <= offsets[1:][row[order]]]
    lane_ids = offsets_to_segment_ids(offsets[lane_offsets])[order]
    matches = (lane_ids[1:] == lane_ids[:-1]).nonzero()[0]
    packed, width = _leading_bytes(data, window)
    for shift in (*range(0, window - width, width), window - width):
        matches = matches[
            packed[order[matches] + shift] == packed[order[matches + 1] + shift]
        ]

    is_first = np.zeros(len(data), dtype=bool)
    is_first[
        np.minimum.reduceat(order, np.delete(np.arange(len(order)), matches + 1))
    ] = True
    boundaries = run_offsets(row, is_first)
    run_mask = is_first[boundaries[:-1]]
    starts = boundaries[:-1][run_mask]
    stops = boundaries[1:][run_mask]
    return WindowRuns(
        row[starts], starts - offsets[row[starts]], stops - offsets[row[starts]]
    )


def _leading_bytes(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Pack the first `min(length, 8)` bytes at each position into a uint64. Return the values and the byte width."""
    width = min(length, 8)
    overlapping = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return overlapping & np.uint64((1 << 8 * width) - 1), width


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes, width = _leading_bytes(data, length)
    hashes *= np.uint64(_MULTIPLIER)
    hashes ^= hashes >> np.uint64(29)
    for step in _doubling_steps(width, length):
        hashes = (
            hashes[:-step] * np.uint64(pow(_MULTIPLIER, step + 1, 1 << 64))
            + hashes[step:]
        )
    return hashes


def _doubling_steps(width: int, target: int) -> list[int]:
    """Return the shifts that combine aggregates over `width` elements into aggregates over `target` elements."""
    steps = []
    while width < target:
        steps.append(min(width, target - width))
        width += steps[-1]
    return steps
