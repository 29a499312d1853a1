"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for cosine similarity (Andoni et al., 2015).

Each hash randomly rotates a vector and returns the index and sign of its largest-magnitude coordinate. The rotation
is approximated by three rounds of random sign flips and fast Hadamard transforms. Each table concatenates several
hashes into a code. A vector probes its own code plus the codes obtained from its next-largest coordinates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are padded to this dimension, because the transforms mix poorly below it.
MIN_WIDTH = 64
MIN_HASHES = 3
ROTATION_ROUNDS = 3
N_RUNNERS_UP = 3
SIMULATED_PAIRS = 2000
FLOATS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class HashTables:
    """An LSH scheme with `n_tables` tables, each using `n_hashes` hashes and `n_probes` probes per vector."""

    n_tables: int
    n_hashes: int
    n_probes: int = 8
    seed: int = 42

    @classmethod
    def for_recall(
        cls, n_vectors: int, dim: int, cosine: float, recall: float
    ) -> HashTables:
        """Choose enough hashes for one code per vector and enough tables to reach `recall` at similarity `cosine`.

        More similar pairs have higher recall. The per-table collision probability is estimated from random pairs
        with exactly that similarity.
        """
        width = _padded_width(dim)
        single_table = cls(
            1, max(MIN_HASHES, math.ceil(math.log(max(n_vectors, 1), 2 * width)))
        )
        queries, orthogonal = np.random.default_rng(single_table.seed).normal(
            size=(2, SIMULATED_PAIRS, width)
        )
        queries = normalize_rows(queries)
        orthogonal = normalize_rows(
            orthogonal - (orthogonal * queries).sum(axis=1, keepdims=True) * queries
        )
        neighbors = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
        n_collisions = (
            single_table.codes(queries) == single_table.codes(neighbors)[:, :, :1]
        ).sum()
        miss_probability = 1 - (n_collisions + 1) / (SIMULATED_PAIRS + 2)
        return replace(
            single_table,
            n_tables=math.ceil(math.log(1 - recall) / math.log(miss_probability)),
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the codes to probe for each unit vector and table, starting with the vector's own code."""
        width = _padded_width(vectors.shape[1])
        shape = (ROTATION_ROUNDS, width, self.n_tables * self.n_hashes, 1)
        signs = np.random.default_rng([self.seed, width]).choice(
            np.float32([-1, 1]), shape
        )
        padded = np.pad(
            vectors.astype(np.float32), ((0, 0), (0, width - vectors.shape[1]))
        )
        batch_size = max(1, FLOATS_PER_BATCH // signs[0].size)
        parts = (
            _rotate(padded[start : start + batch_size], signs)
            for start in range(0, len(padded), batch_size)
        )
        return np.concatenate(
            [
                self._probes(part.reshape(-1, self.n_tables, self.n_hashes, width))
                for part in parts
            ]
        )

    def _probes(self, rotated: np.ndarray) -> np.ndarray:
        """Return the best combinations of the hashes' top coordinates, ranked by total squared gap to the largest."""
        axes = np.argsort(-np.abs(rotated), axis=-1)[..., : 1 + N_RUNNERS_UP]
        values = np.take_along_axis(rotated, axes, -1)
        vertices = 2 * axes + (values < 0)
        squared_gaps = (np.abs(values[..., :1]) - np.abs(values)) ** 2
        shape = (len(rotated), self.n_tables, -1)
        codes = vertices[:, :, 0]
        costs = squared_gaps[:, :, 0]
        for hash_index in range(1, self.n_hashes):
            codes = (
                codes[..., None] * (2 * rotated.shape[-1])
                + vertices[:, :, hash_index, None]
            ).reshape(shape)
            costs = (costs[..., None] + squared_gaps[:, :, hash_index, None]).reshape(
                shape
            )
            best = costs.argsort(axis=-1, kind="stable")[..., : self.n_probes]
            codes = np.take_along_axis(codes, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return codes


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, scaling first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply every rotation to every vector, up to a common scale factor. Coordinates are on axis 0 internally."""
    rotated = vectors.T[:, None, :]
    for round_signs in signs:
        rotated = np.ascontiguousarray(rotated * round_signs)
        for level in range(len(rotated).bit_length() - 1):
            halves = rotated.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return np.ascontiguousarray(rotated.T)


def _padded_width(dim: int) -> int:
    return max(MIN_WIDTH, 1 << (dim - 1).bit_length())
