"""Count greedy longest-match WordPiece tokens in linear time, without materializing them (Song et al., 2021).

The vocabulary is stored in a trie. On a mismatch, the node's failure link gives the node to resume from, and a
precomputed count gives the number of pieces that greedy matching would have emitted. No backtracking is needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from comeback.llm.arrays import sums
from comeback.llm.batches import map_texts
from comeback.llm.words import WordCache, dictionary_encode_words, split_words

# Prefix added to each word and to word-initial pieces. Pieces without it are continuations.
WORD_START = b" "

UNKNOWN = 0
_ROOT = 0


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_tokens` and `n_unknown`, the count of words that cannot be tokenized.

    Words are split on ASCII whitespace and have no length limit. An unknown word counts as one token, and a null
    text has zero counts. Each row is processed in full and independently, without a shuffle, so duplicate rows and
    rows with a null id are preserved. Empty input returns an empty result.
    """
    automaton = LongestMatchAutomaton(pieces)
    cache = WordCache(docs.sparkSession)

    def compute_counts(texts: pa.Array) -> Sequence:
        words, offsets = split_words(texts)
        distinct, indices = dictionary_encode_words(words.cast(pa.binary()))
        n_pieces = np.array(
            cache.results(distinct, partial(map, automaton.count)), np.int64
        )[indices]
        n_unknown = sums(n_pieces == UNKNOWN, offsets)
        return np.diff(offsets), sums(n_pieces, offsets) + n_unknown, n_unknown

    return map_texts(
        docs, compute_counts, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )


def read_word_pieces(path: str) -> list[bytes]:
    """Read pieces from a SentencePiece `.model`, or from a file with one per line where `##` marks continuations."""
    if not path.endswith(".model"):
        return [
            line[2:] if line[:2] == b"##" else WORD_START + line
            for line in Path(path).read_bytes().split()
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    regular_ids = (
        piece_id
        for piece_id in range(len(model))
        if not (model.is_control(piece_id) or model.is_unknown(piece_id))
    )
    pieces = (
        (model.id_to_piece(piece_id), model.is_byte(piece_id))
        for piece_id in regular_ids
    )
    # SentencePiece represents a single byte in the form <0x0A>, and the start of a word as U+2581.
    return [
        bytes.fromhex(text[3:-1]) if is_byte else text.replace("▁", " ").encode()
        for text, is_byte in pieces
    ]


class LongestMatchAutomaton:
    """A byte trie in which each node has a failure link and a count of the pieces emitted when following it."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        self._arcs = {
            node << 8 | byte: child
            for node, arcs in enumerate(children)
            for byte, child in arcs.items()
        }
        self._failure: list[int | None] = [None] * len(children)
        self._popped = [0] * len(children)

        # Failure links point to shallower nodes, so breadth-first traversal computes each before it is needed.
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                link = self._failure[parent]
                popped = self._popped[parent]
                while link is not None and byte not in children[link]:
                    link, popped = self._failure[link], popped + self._popped[link]
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _ROOT, 1
                elif link is not None:
                    self._failure[node], self._popped[node] = (
                        children[link][byte],
                        popped,
                    )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or `UNKNOWN` if greedy matching fails."""
        arcs = self._arcs
        failure = self._failure
        popped = self._popped
        node, n_pieces = _ROOT, 0
        for byte in WORD_START + word:
            while (child := arcs.get(node << 8 | byte)) is None:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node is None:
                    return UNKNOWN
            node = child
        while node not in (_ROOT, None):
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == _ROOT else UNKNOWN
