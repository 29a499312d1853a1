"""Byte-pair encoding (BPE): repeatedly merge the adjacent pair that forms the lowest-ranked token, leftmost first."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from comeback.errors import ComebackError
from comeback.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from comeback.llm.words import TOKEN_ID_DTYPE

NO_MERGE = 2**31 - 1

# Vectorised merging is quadratic in slice length, so longer slices are merged individually using a heap.
MAX_SHORT_BYTES = 64


class PairMerger:
    """BPE encoder for a vocabulary in which each token's id is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ComebackError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), NO_MERGE])

    def encode(self, slices: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each slice. Slices already in the vocabulary skip merging."""
        short_slices = [
            piece
            for piece in slices
            if len(piece) <= MAX_SHORT_BYTES and piece not in self._ranks
        ]
        merged = dict(zip(short_slices, self._merge_side_by_side(short_slices)))
        return [merged.get(piece) or self._merge_alone(piece) for piece in slices]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_side_by_side(self, slices: list[bytes]) -> list[bytes]:
        """Run vectorised BPE, one merge per unfinished slice per step. `ids` stores each token at its first byte."""
        data, offsets = flatten_binary_array(pa.array(slices, pa.binary()))
        ids = self._byte_ids[data]
        slice_ids = offsets_to_segment_ids(offsets)
        rank = self._rank_of(ids, np.roll(ids, -1))
        rank[offsets[1:] - 1] = NO_MERGE
        active = np.arange(len(ids))
        while len(active):
            bounds = run_offsets(slice_ids[active])
            best = np.minimum.reduceat(
                rank[active] << 32 | np.arange(len(active)), bounds[:-1]
            )
            has_merge = best >> 32 != NO_MERGE
            merge_idx = best[has_merge] & 0xFFFFFFFF
            (
                ids[active[merge_idx]],
                ids[active[merge_idx + 1]],
                rank[active[merge_idx]],
            ) = (rank[active[merge_idx]], -1, NO_MERGE)
            with_prev = merge_idx[merge_idx > bounds[:-1][has_merge]]
            with_next = merge_idx[merge_idx + 2 < bounds[1:][has_merge]]
            left = active[np.append(with_prev - 1, with_next)]
            right = active[np.append(with_prev, with_next + 2)]
            rank[left] = self._rank_of(ids[left], ids[right])
            keep_mask = has_merge.repeat(np.diff(bounds))
            keep_mask[merge_idx + 1] = False
            active = active[keep_mask]
        packed = to_binary_array(
            ids[ids >= 0].astype(TOKEN_ID_DTYPE), lengths_to_offsets(ids >= 0)[offsets]
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _merge_alone(self, piece: bytes) -> bytes:
        if piece in self._ranks:
            return np.array([self._ranks[piece]], TOKEN_ID_DTYPE).tobytes()
        stop_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_stop = {stop: start for start, stop in stop_by_start.items()}
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start = start_by_stop[boundary]
                stop = stop_by_start[boundary]
                if (rank := self._ranks.get(piece[start:stop])) is not None:
                    heapq.heappush(candidates, (rank, start, stop))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while candidates:
            _, start, stop = heapq.heappop(candidates)
            if stop_by_start.get(boundary := stop_by_start.get(start)) == stop:
                del stop_by_start[boundary]
                stop_by_start[start], start_by_stop[stop] = stop, start
                push_candidate(start)
                push_candidate(stop)
        return np.array(
            [self._ranks[piece[start:stop]] for start, stop in stop_by_start.items()],
            TOKEN_ID_DTYPE,
        ).tobytes()
