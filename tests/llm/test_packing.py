from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from comeback.errors import ComebackError
from comeback.llm import queries
from comeback.llm.grouping_search import UNASSIGNED, Island, bin_count_lower_bound
from comeback.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from comeback.llm.words import get_vocabulary_path
from comeback.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


def make_triplet_sizes(n_bins: int) -> np.ndarray:
    """Generate triplets of item sizes that exactly fill bins of capacity 1,000, a hard case for best-fit packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(251, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def count_gapless_sequences(packed, capacity: int) -> int:
    pieces = (
        packed.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset + pieces.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    return pieces.sequence_id.nunique()


def test_piece_token_ids_match_full_text_tokenization(spark):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.PACKING_TOKENIZER_FILE))
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, generate_text(20_000, 0)]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece),
                    piece.tobytes(),
                )
            )
    packed = pack_pieces(
        queries.build_training_pieces(
            add_conflicting_columns(make_documents(spark, rows))
        )
    )
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sort_rows(
        expected
    )

    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    assert len(sequences) == count_gapless_sequences(packed, 4096)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_crossover_injects_whole_bins_and_unassigns_displaced_items():
    sizes = make_triplet_sizes(20)
    island = Island(sizes, 1000, [], np.random.default_rng(0))
    island.evolve(population=2, generations=0)
    child = island.cross(*island.packings)
    child_bins, receiver_bins, donor_bins = (
        {tuple((bins == bin_id).nonzero()[0]) for bin_id in range(bins.max() + 1)}
        for bins in (child, *island.packings)
    )
    injected = {item for items in child_bins - receiver_bins for item in items}
    assert injected and child_bins <= receiver_bins | donor_bins
    affected = {
        item
        for items in receiver_bins
        if injected.intersection(items)
        for item in items
    }
    assert set((child == UNASSIGNED).nonzero()[0]) == affected - injected


def test_lower_bound_accounts_for_large_items_and_total_size():
    assert bin_count_lower_bound(make_triplet_sizes(20), 1000) == 20
    assert bin_count_lower_bound(np.array([6, 6, 6, 1]), 10) == 3
    assert bin_count_lower_bound(np.array([7, 7, 7, 4, 4]), 10) == 4


def test_island_search_beats_best_fit_and_is_deterministic(spark):
    pieces = create_local_dataframe(
        spark, enumerate(make_triplet_sizes(80).tolist()), "row int, length int"
    )
    best_fit_count = count_gapless_sequences(
        pack_pieces(pieces, 1000, SearchConfig(120, 1, 1, generations=0, population=1)),
        1000,
    )
    first_run, second_run = (
        pack_pieces(pieces, 1000, SearchConfig(120, generations=60)) for _ in range(2)
    )
    assert count_gapless_sequences(first_run, 1000) <= 84 < best_fit_count
    assert (
        collect_sorted_rows(first_run) == collect_sorted_rows(second_run)
        and first_run.count() == 240
    )


def test_query_uses_minimum_number_of_sequences(spark, data_dir):
    packed = queries.packed_pieces(spark, data_dir)
    assert (
        count_gapless_sequences(packed, 4096)
        == packed.selectExpr("ceil(sum(length) / 4096)").first()[0]
    )


def test_handles_empty_input_and_rejects_invalid_lengths_and_tokenizer(spark):
    assert (
        pack_pieces(queries.build_training_pieces(make_documents(spark, []))).count()
        == 0
    )
    with pytest.raises(ComebackError, match="2 pieces"):
        pack_pieces(
            create_local_dataframe(spark, [[None], [5], [11]], "length int"), 10
        )
    with pytest.raises(ComebackError, match="white space"):
        tokenize_into_pieces(
            make_documents(spark, []), get_vocabulary_path("byte_bpe_50k.json"), 1
        )
