from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import queries, repeated_passages
from comeback.llm.arrays import flatten_binary_array
from comeback.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from comeback.llm.suffix_sorting import build_suffix_arrays
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_conflicting_columns,
)


def reference_deduplicate_passages(rows: list[tuple], window: int) -> list[tuple]:
    """Return each document's ID, byte length, removed spans and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
                remaining,
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"aab\x00\xff"), max_size=40).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_builds_suffix_array_for_each_sequence(sequences):
    data, offsets = flatten_binary_array(pa.array(sequences, pa.binary()))
    expected = [
        offset + start
        for offset, sequence in zip(offsets, sequences)
        for _, start in sorted((sequence[i:], i) for i in range(len(sequence)))
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_matches_reference_for_edge_cases_duplicates_boundaries_and_long_text(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    long_text = generate_text(30_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage}>",
        passage[:99],
        passage,
        passage[:50],
        passage[50:],
        f"[{passage}{passage}]",
    ]
    texts += [
        long_text,
        f"{long_text[:70_000]} changed {long_text[70_000:]}",
        *[generate_text(80, 2)] * 30,
    ]
    rows = [(doc_id * 10**17 - 2**62, text) for doc_id, text in enumerate(texts)]
    actual = collect_sorted_rows(
        find_repeated_passages(
            add_conflicting_columns(make_documents(spark, rows[::-1]))
        )
    )
    assert actual == reference_deduplicate_passages(rows, 100)


@pytest.mark.parametrize("window", [5, 24])
def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "MAX_ANCHOR_BYTES", 3 * window)
    monkeypatch.setattr(repeated_passages, "PASSAGE_WINDOWS", 50)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 2000)
    rng = random.Random(window)
    parts = ["a", "b", "c", "é", "d", "the same old words "]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 60))))
        for doc_id in range(150)
    ]
    assert collect_sorted_rows(
        find_repeated_passages(make_documents(spark, rows), window)
    ) == reference_deduplicate_passages(rows, window)


def test_removal_preserves_valid_utf8_and_all_rows(spark):
    # The characters at both ends of the repeated passage share one of their two UTF-8 bytes with those in the original.
    rows = [
        (1, "äshared textö"),
        (1, "äshared textö"),
        (2, "<Ĥshared textü>"),
        (3, None),
        (None, "äshared textö"),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = remove_repeated_passages(docs_df, window=8)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *rows[:2],
        (2, "<>"),
        *rows[3:],
    ]
    assert find_repeated_passages(make_documents(spark, [])).count() == 0


def test_passage_removal_query_matches_reference_on_sample_corpus(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    assert collect_sorted_rows(queries.passage_removal(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in reference_deduplicate_passages(
            rows, 100
        )
    ]
