"""Pack documents into training sequences with little padding and no unnecessary splits (Ding et al., 2024).

Pieces are hash-partitioned into pools of bounded size, so each pool has the corpus's length distribution and
packing it independently wastes less than one sequence. Several islands search each pool as separate tasks. After
each epoch, a shuffle migrates every island's best packing to the next island. Only lengths and bin ids are
shuffled during the search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comeback.errors import ComebackError
from comeback.functions.columns import require_columns
from comeback.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from comeback.llm.batches import split_batches, map_batches, select_texts
from comeback.llm.grouping_search import Island
from comeback.llm.joins import get_shuffle_partitions
from comeback.llm.scratch import scratch_tables, materialize
from comeback.llm.words import TOKEN_ID_DTYPE, WordCache, split_words

SEQUENCE_CAPACITY = 4096

# Words per tokenizer call. Batching is several times faster than encoding words individually.
WORDS_PER_CALL = 256
# Special token that separates the words in a batch. It cannot occur inside a word.
_SEPARATOR = b"\n"

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PACKINGS_SCHEMA = (
    "pool bigint, island int, sizes array<int>, bins array<int>, cost array<bigint>"
)
_SPACING_PROBE = "One  word,\tthen\nit's 12 more . "


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the packing search. An island stops early once it reaches its pool's lower bound."""

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    generations: int = 20
    population: int = 6
    seed: int = 42


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split only texts longer than `capacity` into pieces of that length.

    Each row has `doc_id`, the `piece` index, its `start` and `length` in tokens, and its `ids` as little-endian
    unsigned 32-bit integers. Null text is treated as empty and yields one piece containing only the end id.
    Duplicate rows and rows with a null id are processed normally. The tokenizer must discard whitespace, because
    encodings are cached per word.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    cache = WordCache(docs.sparkSession)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_words = partial(_encode_words, tokenizer)
    expected_ids = np.array(
        tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids, TOKEN_ID_DTYPE
    )
    tokenizer.add_special_tokens([_SEPARATOR.decode()])
    if (
        b"".join(encode_words(_SPACING_PROBE.encode().split()))
        != expected_ids.tobytes()
    ):
        raise ComebackError(
            "This tokenizer encodes white space, so texts cannot be encoded word by word"
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in split_batches(batches, "text"):
            words, word_offsets = split_words(chunk["text"])
            ids, id_offsets = cache.token_ids(words.cast(pa.binary()), encode_words)
            ids = np.insert(ids, id_offsets[word_offsets[1:]], end_id)
            text_offsets = id_offsets[word_offsets] + np.arange(len(word_offsets))
            first_piece = lengths_to_offsets(-(-np.diff(text_offsets) // capacity))
            row = offsets_to_segment_ids(first_piece)
            piece = np.arange(len(row)) - first_piece[row]
            offsets = np.append(text_offsets[row] + piece * capacity, len(ids))
            yield chunk["doc_id"].take(row), piece, piece * capacity, np.diff(
                offsets
            ), to_binary_array(ids, offsets)

    return map_batches(select_texts(docs), tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length`, aiming for the fewest sequences.

    Pieces in a sequence are contiguous from offset 0. Every row, including duplicates, is placed once and keeps its
    other columns; existing `sequence_id` and `offset` columns are overwritten. A length that is null or outside 1 to
    `capacity` raises `ComebackError`. Placement of equal-length rows depends on input order. Empty input returns
    an empty result.
    """
    require_columns(pieces, ["length"], "The table of pieces")
    # Materialise the rows so their ids are stable across downstream task retries.
    indexed = pieces.drop("sequence_id", "offset").selectExpr(
        "monotonically_increasing_id() AS row",
        "try_cast(length AS int) AS size",
        "struct(*) AS piece",
    )
    indexed = materialize(indexed, "pieces")
    n_rows, n_valid = indexed.selectExpr(
        "count(*)", f"count_if(size BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_rows:
        raise ComebackError(
            f"{n_rows - n_valid:,} pieces have no length from 1 to {capacity:,}"
        )
    placements = _places(
        indexed.select("row", "size"),
        max(1, -(-n_rows // config.pool_pieces)),
        capacity,
        config,
    )
    # The placements are narrow, so use them as the build side of a hash join to avoid sorting the wide rows.
    return indexed.join(placements.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> Sequence[bytes]:
    """Encode words in newline-separated batches and return the packed token ids of each word."""
    ids = []
    for start in range(0, len(words), WORDS_PER_CALL):
        lines = _SEPARATOR.join(words[start : start + WORDS_PER_CALL]) + _SEPARATOR
        ids += tokenizer.encode_batch_fast([lines.decode()], add_special_tokens=False)[
            0
        ].ids
    ids = np.array(ids, TOKEN_ID_DTYPE)
    ends = (ids == ids[-1]).nonzero()[0]
    return to_binary_array(
        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    ).to_numpy(zero_copy_only=False)


def _places(
    sizes: DataFrame, n_pools: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Run the packing search and return the `sequence_id` and `offset` of each `row`."""
    spark = sizes.sparkSession
    n_tasks = min(get_shuffle_partitions(spark), n_pools * config.islands)
    with scratch_tables(spark, "packing") as store:
        pools = sizes.groupBy(F.expr(f"pmod(xxhash64(row), {n_pools}) AS pool"))
        pools = store(
            pools.agg(F.expr("sort_array(collect_list(struct(size, row))) AS members"))
        )
        packings = pools.selectExpr(
            "pool",
            f"explode(sequence(0, {config.islands - 1})) AS island",
            "members.size AS sizes",
        )
        for epoch in range(config.epochs):
            islands = packings.repartition(n_tasks, "pool", "island").groupBy(
                "pool", "island"
            )
            packings = islands.applyInArrow(
                _make_epoch_fn(epoch, capacity, config), _PACKINGS_SCHEMA
            )

        best_packings = packings.groupBy("pool").agg(
            F.expr("min(struct(cost, bins)).bins AS bins")
        )
        assignments = pools.join(best_packings, "pool").selectExpr(
            "pool", "inline(arrays_zip(members, bins))"
        )
        rows = assignments.selectExpr(
            "members.*", "shiftleft(pool, 32) + bins AS sequence_id"
        )
        running_total = F.sum("size").over(
            Window.partitionBy("sequence_id").orderBy(F.desc("size"), "row")
        )
        return materialize(
            rows.select(
                "row", "sequence_id", (running_total - F.col("size")).alias("offset")
            ),
            "piece-places",
        )


def _make_epoch_fn(epoch: int, capacity: int, config: SearchConfig):
    """Return a function that evolves one island and migrates a copy of its best packing to the next island."""

    def evolve(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        packings = (
            [bins.values.to_numpy().astype(np.int64) for bins in rows["bins"]]
            if epoch
            else []
        )
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(rows["sizes"][0].values.to_numpy(), capacity, packings, rng)
        island.evolve(config.population, config.generations)
        retained = island.packings[:1] if island.is_solved else island.packings
        output = [*retained, retained[0]]
        return pa.table(
            {
                "pool": [pool_id] * len(output),
                "island": pa.array(
                    [island_id] * len(retained) + [(island_id + 1) % config.islands],
                    pa.int32(),
                ),
                "sizes": pa.repeat(rows["sizes"][0], len(output)),
                "bins": [bins.astype(np.int32) for bins in output],
                "cost": [list(island.cost(bins)) for bins in output],
            }
        )

    return evolve
