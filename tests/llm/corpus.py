"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

SYLLABLES = "th er an ing ou re on ble tion ea st sch ä ción ñ è".split()

# Edge cases that operators must handle: null or blank text, unusual whitespace, multibyte characters, a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÄÖÜ İ ſ K ǅ ΟΔΟΣ J̌ no break em\u0085next\x1cfile \x00 end\n",
    "😀😀 漢字かな 𝔘𝔫𝔦 é ́ ٣٤٥ ½ " * 9,
    "it's I'LL we've ''s 'd 're' '\n\n  x  \t y   ",
    "<|endoftext|> <|ENDOFTEXT|>",
    "a" * 3000,
    "ab " * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bytes start stop runs spans words lines host kept fingerprint component_id document place label content "
    "metadata probability held_out block piece length ids row offset sequence_id n_words _salt a.b"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(n_words: int, seed: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def make_documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": (*rest, None)[0],
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        ),
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    component_by_node = {node: {node} for node in node_ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
