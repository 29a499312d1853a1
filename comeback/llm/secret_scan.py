"""Finding and redacting credentials: by their known shapes, and by looking more random than language does."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.batches import map_texts, text_function

PLACEHOLDER = "[REDACTED]"


class Shape(NamedTuple):
    """A known form of secret. Its value is the pattern's group, and must have `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


class Alphabet(NamedTuple):
    """A class of characters, and the entropy in bits that some window of a random string of them reaches."""

    kind: str
    characters: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        """The candidate strings: runs that fill a window."""
        return f"[{self.characters}]{{{self.window},}}"


SHAPES = (
    Shape(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Shape("access", "(AKIA[A-Z0-9]+)", 16),
    Shape("hex", "([0-9a-f]{32,})", 32),
)

# From narrow to wide, because a string is reported under the first class that finds it.
ALPHABETS = (
    Alphabet("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    Alphabet("entropy_base32", "A-Z2-7", 20, 3.5),
    Alphabet("entropy_base64", "A-Za-z0-9+/_-", 20, 3.8),
)

# Harmless strings that can have a high entropy. A pattern must match the whole candidate.
ALLOW_LIST = (
    r"[0-9_/+-]+",  # numbers and dates
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[_/+-]++[0-9a-z]?[0-9]*+)++[0-9]{0,4}",  # words, names and paths
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"(?i:.*(?:example|sample|placeholder|abcdefgh|01234567|12345678).*)",  # stand-ins and alphabets
)

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)
_SPANS = "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
_ANY_CANDIDATE = "|".join(form.pattern for form in (*SHAPES, *ALPHABETS))


class Span(NamedTuple):
    """A secret's place in code points, end exclusive. Before `value_start` stands only its name."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Each row's `doc_id` and the `spans` of its secrets, by start and then in the order of the kinds.

    Each of `SHAPES` gives its leftmost matches that do not overlap; the allow-list never removes those. Each of
    `ALPHABETS` adds the runs in which a sliding window reaches its entropy, unless the run is allowed or lies
    within a span found before. Null and empty texts have no spans. Rows are scanned whole and each by itself,
    so repeated rows and rows without an id are returned like any other, and no rows give no rows.
    """
    return map_texts(
        docs, partial(_span_lists, allowed=_compile(allow_list)), f"spans {_SPANS}"
    )


def redact_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """The documents with a placeholder for the value of each secret. Other texts, null too, stay as they are."""
    redacted = text_function(
        partial(_redactions, allowed=_compile(allow_list), placeholder=placeholder),
        "string",
    )
    return docs.withColumn("text", F.coalesce(redacted(F.col("text")), F.col("text")))


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """The Shannon entropy of each window, from counts that change by one character in and one out."""
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts = Counter(candidate[:window])
    total = sum(weight[n] for n in counts.values())
    yield (weight[window] - total) / window
    for leaving, entering in zip(candidate, candidate[window:]):
        for character, change in ((leaving, -1), (entering, 1)):
            total += weight[counts[character] + change] - weight[counts[character]]
            counts[character] += change
        yield (weight[window] - total) / window


def _compile(allow_list: Sequence[str]) -> list[re.Pattern]:
    return [re.compile(pattern, re.ASCII) for pattern in allow_list]


def _spans(text: str, allowed: Sequence[re.Pattern]) -> list[Span]:
    spans = [
        Span(shape.kind, *match.span(), match.start(1))
        for shape in SHAPES
        for match in re.finditer(shape.pattern, text, re.ASCII)
        if len(match[1]) >= shape.min_length
    ]
    covered = bytearray(len(text))
    for alphabet in ALPHABETS:
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        spans += [
            Span(alphabet.kind, *match.span(), match.start())
            for match in re.finditer(alphabet.pattern, text)
            if covered.find(0, *match.span()) >= 0
            and any(
                entropy >= alphabet.min_entropy
                for entropy in window_entropies(match[0], alphabet.window)
            )
            and not any(pattern.fullmatch(match[0]) for pattern in allowed)
        ]
    return sorted(spans, key=lambda span: span.start)


def _findings(
    texts: pa.Array, allowed: Sequence[re.Pattern]
) -> Iterator[tuple[int, str, list[Span]]]:
    """The row, text and spans of each text with secrets. One automaton pass rules out nearly all the others."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANY_CANDIDATE)
    ).to_pylist():
        text = texts[row].as_py()
        if spans := _spans(text, allowed):
            yield row, text, spans


def _span_lists(texts: pa.Array, allowed: Sequence[re.Pattern]) -> list[pa.Array]:
    found = {row: spans for row, _, spans in _findings(texts, allowed)}
    return [
        pa.array([found.get(row, ()) for row in range(len(texts))], pa.list_(_SPAN))
    ]


def _redactions(
    texts: pa.Array, allowed: Sequence[re.Pattern], placeholder: str
) -> pa.Array:
    """The redacted texts, with null for those that need no change."""
    redacted: list[str | None] = [None] * len(texts)
    for row, text, spans in _findings(texts, allowed):
        kept, end = [], 0
        for span in sorted(spans, key=lambda span: span.value_start):
            if span.value_start > end or not kept:
                kept.append(text[end : span.value_start])
            end = max(end, span.end)
        redacted[row] = placeholder.join([*kept, text[end:]])
    return pa.array(redacted, pa.string())
