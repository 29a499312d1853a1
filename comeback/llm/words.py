"""Split texts into words and cache expensive per-word computations."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from comeback.errors import ComebackError
from comeback.llm.arrays import flatten_binary_array, lengths_to_offsets

HASH_SEED = 42

# Together, these limit each cache to about 150 MB.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_LENGTH = 40

# Token ids are stored as little-endian unsigned 32-bit integers, the usual layout of training shards.
TOKEN_ID_DTYPE = np.dtype("<u4")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return a flat array of non-empty words and each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ],
    )


def dictionary_encode_words(words: pa.Array) -> tuple[list, np.ndarray]:
    """Return the distinct words and each input word's index into that list."""
    encoded = words.dictionary_encode()
    return encoded.dictionary.to_numpy(
        zero_copy_only=False
    ).tolist(), encoded.indices.to_numpy().astype(np.int64)


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each byte string, matching Spark's `xxhash64` but unsigned."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings, repeat(HASH_SEED)), np.uint64
    )


class WordCache:
    """Per-word result cache. Each Python worker fills its own copy of an empty broadcast and reuses it across tasks."""

    def __init__(self, spark: SparkSession):
        self._known = spark.sparkContext.broadcast({})

    def results(self, words: list, compute: Callable[[list], Iterable]) -> list:
        """Return the result for each word, passing all cache misses to `compute` in one batch."""
        cache = self._known.value
        results = list(map(cache.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        if len(cache) + len(miss_indices) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(cache) // 4):
                cache.popitem()
        misses = [words[index] for index in miss_indices]
        for index, word, result in zip(
            miss_indices, misses, compute(misses) if misses else (), strict=True
        ):
            results[index] = result
            if len(word) <= MAX_CACHED_LENGTH:
                cache[word] = result
        return results

    def token_ids(
        self, words: pa.Array, encode: Callable[[list], Iterable[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each word's offset into them. `encode` must return packed ids."""
        distinct, indices = dictionary_encode_words(words)
        packed, offsets = flatten_binary_array(
            pa.array(self.results(distinct, encode), pa.large_binary()).take(indices)
        )
        return packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def get_vocabulary_path(name: str) -> str:
    """Return the path to a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ComebackError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
