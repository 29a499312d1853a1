"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a history. It has an arc for each word that followed it in training, and a failure arc to the
history that is one word shorter. Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995) over add-one unigrams:

    P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a)        P(w) = (c(w) + 1) / (N + V + 1)

A failure arc therefore has weight a / (c(h) + a), and all weights can be derived from counts alone. This lets each
task build only the part of the automaton that is reachable from its own texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

# Id of the end-of-text token.
END_TOKEN = 0

LANE_TOKENS = 64

_ROOT = 0
_TEXT_START = np.uint64(0x243F6A8885A308D3)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SmoothingParams(NamedTuple):
    """Total and distinct token counts of the training set, and the concentration `a` for each order from 2 up."""

    n_tokens: int
    n_distinct: int
    concentrations: Sequence[float]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all out-of-vocabulary words as a single word."""
        return (counts + 1) / (self.n_tokens + self.n_distinct + 1)


def iter_ngram_keys(
    tokens: np.ndarray, word_keys: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `order`, yield the 64-bit key of the n-gram ending at each token. Texts are left-padded."""
    keys = unigram_keys = word_keys[tokens]
    yield keys
    for _ in range(1, order):
        history = (
            np.where(np.roll(tokens, 1) == END_TOKEN, _TEXT_START, np.roll(keys, 1))
            * _MULTIPLIER
        )
        keys = (history ^ history >> np.uint64(32)) * _MULTIPLIER + unigram_keys
        yield keys


class BackoffAutomaton:
    """The automaton states and arcs reachable from a set of texts. Weights are log10 probabilities."""

    def __init__(
        self,
        tokens: np.ndarray,
        word_keys: np.ndarray,
        counts: Sequence[np.ndarray],
        smoothing: SmoothingParams,
    ):
        """For each order, `counts` holds the training count of each distinct n-gram in `tokens`, sorted by key."""
        self.order = len(counts)
        self._n_words = len(word_keys)
        # State layout: the root, then for each history length one state per n-gram and a final start-of-text state.
        first_state = np.cumsum(
            [0, 1, *(len(order_counts) + 1 for order_counts in counts[:-1])]
        )
        start_state = first_state[1:] - 1
        failures = [[_ROOT]]
        failure_weights = [[1.0]]
        arcs = []

        for n, (keys, ngram_counts) in enumerate(
            zip(iter_ngram_keys(tokens, word_keys, self.order), counts), start=1
        ):
            ngram_ids = np.unique(keys, return_inverse=True)[1]
            positions = np.empty(len(ngram_counts), np.int64)
            positions[ngram_ids] = np.arange(len(tokens))
            if n == 1:
                self.token_counts = ngram_counts[ngram_ids]
                source = suffix = np.full(len(ngram_counts), _ROOT)
                probability = smoothing.unigram(ngram_counts)
            else:
                concentration = smoothing.concentrations[n - 2]
                # The start-of-text count equals the count of the end-of-text token, which is always last.
                totals = np.append(counts[n - 2], self.token_counts[-1]) + concentration
                failures.append(np.append(suffix, start_state[n - 2]))
                failure_weights.append(concentration / totals)
                history = np.where(
                    tokens[positions - 1] == END_TOKEN,
                    len(totals) - 1,
                    lower_order_ids[positions - 1],
                )
                source, suffix = (
                    first_state[n - 1] + history,
                    first_state[n - 1] + lower_order_ids[positions],
                )
                probability = (
                    ngram_counts
                    + concentration * probability[lower_order_ids[positions]]
                ) / totals[history]
            target = (
                first_state[n] + np.arange(len(ngram_counts))
                if n < self.order
                else suffix
            )
            target = np.where(tokens[positions] == END_TOKEN, start_state[-1], target)
            has_arc = (ngram_counts > 0) | (n == 1)
            arcs.append(
                [
                    field[has_arc]
                    for field in (
                        source * self._n_words + tokens[positions],
                        target,
                        probability,
                    )
                ]
            )
            lower_order_ids = ngram_ids

        arc_keys, self._target, probabilities = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(arc_keys)
        self._weight = np.log10(probabilities)
        self._failure = np.concatenate(failures)
        self._failure_weight = np.log10(np.concatenate(failure_weights))

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton over the tokens from left to right and return each token's weight.

        A state depends only on the last `order - 1` tokens, so the stream is split into vectorized lanes that
        overlap by that many tokens. As a result, one long text is no slower than many short ones.
        """
        n_lanes = -(-len(tokens) // LANE_TOKENS)
        overlap = self.order - 1
        padded = np.pad(
            tokens,
            (overlap, n_lanes * LANE_TOKENS - len(tokens)),
            constant_values=END_TOKEN,
        )
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((overlap + LANE_TOKENS, n_lanes))
        for step in range(overlap + LANE_TOKENS):
            states, weights[step] = self._read(
                states, padded[step::LANE_TOKENS][:n_lanes]
            )
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _read(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure arcs until an arc matches. The root matches every word."""
        weights = np.zeros(len(states))
        arcs = self._arcs.get_indexer(states * self._n_words + words)
        unmatched = np.arange(len(states))
        while len(unmatched := unmatched[arcs[unmatched] < 0]):
            weights[unmatched] += self._failure_weight[states[unmatched]]
            states[unmatched] = self._failure[states[unmatched]]
            arcs[unmatched] = self._arcs.get_indexer(
                states[unmatched] * self._n_words + words[unmatched]
            )
        return self._target[arcs], weights + self._weight[arcs]
