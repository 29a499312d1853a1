from __future__ import annotations

import hashlib
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from comeback.llm import byte_pairs, queries
from comeback.llm.arrays import flatten_binary_array
from comeback.llm.pretokenizer import Pretokenizer
from comeback.llm.words import get_vocabulary_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''  stmdrevlS\n\t \x1c1½é漢😀.!"


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_pairs.read_ranks(get_vocabulary_path(queries.BYTE_PAIR_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer() -> Pretokenizer:
    return Pretokenizer()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=1, max_size=5))
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    data, offsets = flatten_binary_array(pa.array(texts))
    actual = [
        data[start:stop].tobytes().decode()
        for start, stop in pairwise(pretokenizer.slice_offsets(data, offsets))
    ]
    assert actual == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, library):
    rng = random.Random(0)
    unicode_sample = "a".join(
        chr(codepoint)
        for codepoint in range(0, 0x20000, 3)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_sample,
        generate_text(30_000, 0),
        "".join(filter(str.isalpha, generate_text(3000, 1))),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=200)) for _ in range(200)] + [
        "=" * n + " " * n for n in range(80)
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        token_ids = library.encode_ordinary(text or "")
        offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(token_ids)), initial=0)
        )[:-1]
        expected.append(
            (
                doc_id,
                *(np.array(values, "<u4").tobytes() for values in (token_ids, offsets)),
            )
        )
    encoded = byte_pairs.encode(
        add_conflicting_columns(make_documents(spark, rows)), ranks
    )
    assert collect_sorted_rows(encoded) == sort_rows(expected)
    assert collect_sorted_rows(byte_pairs.decode(encoded, ranks)) == sort_rows(
        (key, (text or "").encode()) for key, text in rows
    )


def test_handles_empty_input_and_rejects_unknown_token_ids(spark, ranks):
    assert byte_pairs.encode(make_documents(spark, []), ranks).count() == 0
    assert collect_sorted_rows(
        byte_pairs.encode_and_decode(make_documents(spark, [(1, None)]), ranks)
    ) == [(1, b"", b"")]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        byte_pairs.decode(
            spark.sql("SELECT 1 AS doc_id, X'FFFFFF00' AS ids"), ranks
        ).collect()


def test_round_trip_query_matches_tiktoken_on_sample_corpus(spark, data_dir, library):
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        token_ids = np.array(library.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(queries.byte_pair_round_trip(spark, data_dir)) == sorted(
        expected
    )
