"""Score documents with an n-gram model of any size, trained on the corpus itself.

The model is never pruned, collected or broadcast. Texts are tokenised once into blocks of a few megabytes. Each
block counts its distinct n-grams and receives their corpus-wide counts (see `shared_counts`). It then builds its
part of the backoff automaton and scores its texts.

Words and n-grams are keyed by 64-bit hashes. With a trillion n-grams, about one in twenty million has a collision.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.errors import ComebackError
from comeback.llm.arrays import to_list_array, run_offsets, sums
from comeback.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    SmoothingParams,
    iter_ngram_keys,
)
from comeback.llm.batches import split_batches, map_batches, select_texts
from comeback.llm.joins import get_shuffle_partitions
from comeback.llm.scratch import scratch_tables, materialize
from comeback.llm.shared_counts import (
    REQUEST_SCHEMA,
    pack_uints,
    build_shard_requests,
    aggregate_counts,
    unpack_uints,
)
from comeback.llm.words import dictionary_encode_words, hash_strings, split_words

# The counts at which one-word and two-word contexts get the same weight as their backoff contexts.
CONCENTRATIONS = (1000.0, 10.0)

# These limit memory per task and do not affect results.
BLOCK_BYTES = 2 << 20
SHARD_TOKENS = 1 << 19

_BLOCK = "doc_ids array<bigint>, held_out array<boolean>, n_tokens bigint, word_keys binary, tokens binary"
_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    concentrations: Sequence[float] = CONCENTRATIONS,
) -> DataFrame:
    """Train on the rows that are not `held_out` and score all rows. Each concentration adds one word of context.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Each output row has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10 probabilities
    `base_score` (add-one unigram model) and `score` (full model), and `perplexity`.

    Null text is treated as empty and has only the end token. Rows with a null `held_out` are used for training.
    Duplicate rows and rows with a null id are all counted and returned. With no training rows, every score is 0.
    Empty input returns an empty result.
    """
    if min(concentrations, default=1) <= 0:
        raise ComebackError(f"Concentrations must be positive, not {concentrations}")
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    texts = select_texts(
        docs,
        F.lit(False if held_out is None else held_out)
        .eqNullSafe(True)
        .alias("held_out"),
    )
    with scratch_tables(spark, "language-model") as store:
        # Materialise the blocks so their contents and ids are stable across downstream task retries.
        blocks = store(
            map_batches(texts, _build_token_blocks, _BLOCK).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        n_blocks, n_tokens = blocks.selectExpr(
            "count(*)", "coalesce(sum(n_tokens), 1)"
        ).first()
        n_shards = n_partitions * -(-n_tokens // (SHARD_TOKENS * n_partitions))
        responses = [
            aggregate_counts(
                partial(_requests, blocks, n), n_blocks, n_shards, store
            ).withColumn("length", F.lit(n))
            for n in range(1, len(concentrations) + 2)
        ]
        unigram_totals = (
            responses[0]
            .selectExpr("coalesce(sum(n_total), 0)", "coalesce(sum(n_distinct), 0)")
            .first()
        )
        smoothing = SmoothingParams(*unigram_totals, tuple(concentrations))

        counts = (
            reduce(DataFrame.union, responses)
            .filter("sender IS NOT NULL")
            .drop("n_total", "n_distinct")
        )
        cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("sender"))
        scores = materialize(
            cogrouped.applyInArrow(
                lambda block, block_counts: _score_block(
                    block, block_counts, smoothing
                ),
                _SCORES_SCHEMA,
            ),
            "text-scores",
        )
    return scores.selectExpr(
        *(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{smoothing.n_tokens}L AS train_tokens",
        ),
        *("base_score", "score", "pow(10, -score / n_tokens) AS perplexity"),
    )


def _build_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield one row per block of texts, with its distinct word hashes and its tokens as indices into them."""
    for chunk in split_batches(batches, "text", BLOCK_BYTES):
        words, offsets = split_words(pc.ascii_lower(chunk["text"]))
        vocabulary, indices = dictionary_encode_words(words.cast(pa.binary()))
        tokens = np.insert(indices + 1, offsets[1:], END_TOKEN)
        doc_columns = (
            to_list_array(chunk[name], np.array([0, len(chunk)]))
            for name in ("doc_id", "held_out")
        )
        # Words are never empty, so the empty string can represent the end token.
        yield *doc_columns, [len(tokens)], [
            pack_uints(hash_strings([b"", *vocabulary]))
        ], [pack_uints(tokens)]


def _requests(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Build shard requests with each block's distinct n-grams of the given length and their local training counts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            tokens, word_keys, offsets = _open(block)
            *_, keys = iter_ngram_keys(tokens, word_keys, length)
            is_held_out = (
                block["held_out"][0]
                .values.to_numpy(zero_copy_only=False)
                .repeat(np.diff(offsets))
            )
            distinct_keys, counts = np.unique(keys, return_counts=True)
            held_out_keys, held_out_counts = np.unique(
                keys[is_held_out], return_counts=True
            )
            counts[distinct_keys.searchsorted(held_out_keys)] -= held_out_counts
            yield build_shard_requests(
                block["block"][0].as_py(), distinct_keys, counts, n_shards
            ).columns

    return map_batches(blocks, count_ngrams, REQUEST_SCHEMA)


def _score_block(
    block: pa.Table, responses: pa.Table, smoothing: SmoothingParams
) -> pa.Table:
    tokens, word_keys, offsets = _open(block)
    responses = responses.sort_by([("length", "ascending"), ("shard", "ascending")])
    order_ranges = pairwise(run_offsets(responses["length"].to_numpy()))
    counts = [
        unpack_uints(responses["counts"][start:stop]).view(np.int64)
        for start, stop in order_ranges
    ]
    automaton = BackoffAutomaton(tokens, word_keys, counts, smoothing)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": np.diff(offsets),
            "n_known": sums(automaton.token_counts > 0, offsets),
            "base_score": np.add.reduceat(
                np.log10(smoothing.unigram(automaton.token_counts)), offsets[:-1]
            ),
            "score": np.add.reduceat(automaton.traverse(tokens), offsets[:-1]),
        }
    )


def _open(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a single-row block into its tokens, word keys and text offsets."""
    tokens = unpack_uints(block["tokens"]).view(np.int64)
    return (
        tokens,
        unpack_uints(block["word_keys"]),
        np.append(0, (tokens == END_TOKEN).nonzero()[0] + 1),
    )
