"""Byte-level BPE encoding and decoding of corpora, using the merge ranks in a `.tiktoken` file.

Texts are split with vectorized scans (`pretokenizer`), and each distinct pre-token is merged once per worker
(`pair_merging`). No shuffle is needed; only the fixed-size vocabulary is sent to every executor.

There are no special tokens. Null text is treated as empty and produces no tokens. Rows are processed whole and
independently, so duplicate rows and rows with a null id are preserved, and empty input gives empty output.
Token id and offset columns hold packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from comeback.functions.columns import require_columns
from comeback.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)
from comeback.llm.batches import split_batches, map_batches, map_texts
from comeback.llm.pair_merging import PairMerger
from comeback.llm.pretokenizer import Pretokenizer
from comeback.llm.words import TOKEN_ID_DTYPE, WordCache


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize each document, returning `doc_id`, token `ids` and the tokens' starting byte `offsets` in the text."""
    encoder = _Encoder(docs_df.sparkSession, ranks)
    vocab = _tokens_by_id(ranks)
    token_lengths = np.diff(flatten_binary_array(vocab)[1])

    def encode_with_offsets(texts: pa.Array) -> Sequence:
        ids, id_offsets = encoder.ids(texts)
        starts = lengths_to_offsets(token_lengths[ids])
        relative_starts = starts[:-1] - starts[id_offsets[:-1]].repeat(
            np.diff(id_offsets)
        )
        return to_binary_array(ids, id_offsets), to_binary_array(
            relative_starts.astype(TOKEN_ID_DTYPE), id_offsets
        )

    return map_texts(docs_df, encode_with_offsets, "ids binary, offsets binary")


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `ids`, returning `doc_id` and the `decoded` bytes. Null `ids` count as empty; unknown ids are an error."""
    require_columns(encoded_df, ["doc_id", "ids"], "The table of encoded texts")
    vocab = _tokens_by_id(ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in split_batches(batches, "ids"):
            packed, offsets = flatten_binary_array(chunk["ids"])
            yield chunk["doc_id"], _decode(
                vocab, packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return map_batches(ids_df, decode_batches, "doc_id bigint, decoded binary")


def encode_and_decode(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return `doc_id`, `ids` and the round-tripped `decoded` bytes in one pass, to verify a vocabulary is lossless."""
    encoder = _Encoder(docs_df.sparkSession, ranks)
    vocab = _tokens_by_id(ranks)

    def round_trip(texts: pa.Array) -> Sequence:
        ids, id_offsets = encoder.ids(texts)
        return to_binary_array(ids, id_offsets), _decode(vocab, ids, id_offsets)

    return map_texts(docs_df, round_trip, "ids binary, decoded binary")


class _Encoder:
    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        self._pretokenizer = Pretokenizer()
        self._merger = PairMerger(ranks)
        self._cache = WordCache(spark)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = flatten_binary_array(texts)
        slice_offsets = self._pretokenizer.slice_offsets(data, text_offsets)
        ids, id_offsets = self._cache.token_ids(
            to_binary_array(data, slice_offsets), self._merger.encode
        )
        return ids, id_offsets[slice_offsets.searchsorted(text_offsets)]


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )


def _decode(vocab: pa.Array, ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
    if ids.max(initial=0) >= len(vocab) or (tokens := vocab.take(ids)).null_count:
        raise ValueError("An id is not in the vocabulary")
    data, token_offsets = flatten_binary_array(tokens)
    return to_binary_array(data, token_offsets[id_offsets])
