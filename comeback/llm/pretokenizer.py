r"""Pre-tokenisation for byte-level BPE, using array operations instead of a regular expression.

The slices are the matches of  's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, which also encodes the two characters of lookahead that the pattern needs. Each
class defines a transition function of a small finite automaton. Function composition is associative, so a prefix
scan gives the state before every character. The state and class then determine whether a slice starts there.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. The last whitespace before other text is LEADING_SPACE if it is U+0020, otherwise LONE_SPACE.
(
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    LEADING_SPACE,
    LONE_SPACE,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = CLASSES = range(8)

# Automaton states. States 0-3 represent a run of the character class with the same value.
AFTER_SPACE, BETWEEN, ONE_MORE, TWO_MORE = range(4, 8)
STATES = range(8)

CONTRACTIONS = {
    SHORT_CONTRACTION: (b"s", b"t", b"m", b"d"),
    LONG_CONTRACTION: (b"re", b"ve", b"ll"),
}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a slice."""
    if state in (ONE_MORE, TWO_MORE):
        return (BETWEEN if state == ONE_MORE else ONE_MORE), False
    # An apostrophe begins a contraction only at the start of a slice.
    base_class = OTHER if char_class in CONTRACTIONS else char_class
    if state == base_class <= SPACE or (state == AFTER_SPACE and base_class < SPACE):
        return base_class, False
    entry_states = {
        LEADING_SPACE: AFTER_SPACE,
        LONE_SPACE: BETWEEN,
        SHORT_CONTRACTION: ONE_MORE,
        LONG_CONTRACTION: TWO_MORE,
    }
    return entry_states.get(char_class, char_class), True


class Pretokenizer:
    """Splits text using lookup tables of character classes and composed transition functions."""

    def __init__(self):
        self._classes = _classes_by_code_point()
        # A symbol is a character class plus a start-of-text flag. The previous state is ignored when the flag is set.
        transitions = [
            [
                _transition(BETWEEN if is_first else state, char_class)
                for state in STATES
            ]
            for is_first, char_class in product((False, True), CLASSES)
        ]
        self._starts_slice = np.array(
            [[starts for _, starts in row] for row in transitions]
        ).ravel()
        generators = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(generators))
        for function in functions:
            functions += sorted(
                {
                    _compose_transitions(function, generator)
                    for generator in generators
                }.difference(functions)
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._function_of = np.array(
            [function_ids[generator] for generator in generators], np.int32
        )
        self._products = np.array(
            [
                function_ids[_compose_transitions(*pair)]
                for pair in product(functions, repeat=2)
            ],
            np.int32,
        )
        self._state_after = np.array(
            [function[BETWEEN] for function in functions], np.uint8
        )

    def slice_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the slices in a batch of UTF-8 texts, including the text boundaries."""
        positions = (data & 0xC0 != 0x80).nonzero()[0]
        if not len(positions):
            return np.zeros(1, np.int64)
        symbols = self._symbols(data, positions, offsets)
        states = np.roll(
            self._state_after.take(self._scan(self._function_of.take(symbols))), 1
        )
        return np.append(
            positions[self._starts_slice.take(symbols * len(STATES) + states)],
            len(data),
        )

    def _symbols(
        self, data: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        padded = np.append(data, np.zeros(3, np.uint8))
        code_points = _decode_code_points(padded, positions)
        classes = self._classes.take(code_points)
        is_first = np.zeros(len(positions) + 1, dtype=bool)
        is_first[positions.searchsorted(offsets)] = True

        last_spaces = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_first[1:-1]
        ).nonzero()[0]
        classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), LEADING_SPACE, LONE_SPACE
        )
        apostrophes = (code_points == ord("'")).nonzero()[0]
        suffix_starts = positions[apostrophes] + 1
        n_remaining = offsets[offsets.searchsorted(suffix_starts)] - suffix_starts
        for char_class, suffixes in CONTRACTIONS.items():
            for suffix in suffixes:
                is_match = np.all(
                    [
                        padded[suffix_starts + i] == byte
                        for i, byte in enumerate(suffix)
                    ],
                    axis=0,
                )
                classes[apostrophes[is_match & (n_remaining >= len(suffix))]] = (
                    char_class
                )
        return classes + is_first[:-1] * np.uint8(len(CLASSES))

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan in linear work: scan the composed pairs, then fill in the even indices."""
        if len(functions) < 2:
            return functions
        n_functions = len(self._state_after)
        scanned = functions.copy()
        scanned[1::2] = self._scan(
            self._products.take(functions[:-1:2] * n_functions + functions[1::2])
        )
        scanned[2::2] = self._products.take(
            scanned[1:-1:2] * n_functions + functions[2::2]
        )
        return scanned


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _decode_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 characters that start at the given byte positions."""
    code_points = data.take(positions).astype(np.int32)
    multibyte = (code_points >= 0x80).nonzero()[0]
    lead_bytes = code_points[multibyte]
    starts = positions[multibyte]
    n_continuation = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    value = lead_bytes & 0x3F >> n_continuation
    for i in (1, 2, 3):
        value = np.where(
            i <= n_continuation, value << 6 | data[starts + i] & 0x3F, value
        )
    code_points[multibyte] = value
    return code_points


def _classes_by_code_point() -> np.ndarray:
    """Classify every code point as letter, number, whitespace or other, using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    characters = pa.array(list(code_points.tobytes().decode("utf-32-le")))
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, predicate in {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = OTHER
    return classes
