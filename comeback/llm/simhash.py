"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and a deletion-variant index.

For a maximum Hamming distance `d`, fingerprints are split into `d // 2 + 1` segments, so a matching pair has a
segment that differs by at most one bit. Each segment is indexed once per bit, with that bit masked as a wildcard.
Every matching pair then shares a variant, and variants are long enough that unrelated fingerprints rarely collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.errors import ComebackError
from comeback.functions.columns import array_literal, parse_expressions
from comeback.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_bounded_slices,
)
from comeback.llm.batches import map_batches, map_texts
from comeback.llm.components import (
    LINK_COLUMNS,
    find_connected_components,
    contract_to_stars,
)
from comeback.llm.joins import join_in_tiles, salted_left_join, get_shuffle_partitions
from comeback.llm.scratch import Store, scratch_tables, materialize
from comeback.llm.words import hash_strings, split_words

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

TILE_ROWS = 512
PAIRS_PER_BATCH = 1 << 20


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by single spaces; repeated shingles count each time. A text
    with fewer than `shingle_words` words forms one shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ComebackError(f"A shingle needs at least one word, not {shingle_words}")
    return map_texts(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. Texts without words
    are linked like any other, and duplicate rows are preserved. A row with a null id creates no links; it gets the
    component of documents with the same fingerprint, or null. Empty input returns an empty result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ComebackError(
            f"The distance must be 0 to {FINGERPRINT_BITS - 1} bits, not {max_distance}"
        )
    doc_hashes = materialize(fingerprints(docs, shingle_words), "fingerprints")
    with scratch_tables(docs.sparkSession, "simhash") as store:
        # Deduplicate by fingerprint, using the smallest document id as the representative.
        distinct = store(
            doc_hashes.filter("doc_id IS NOT NULL")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("id"))
        )
        roots = find_connected_components(
            _find_links(distinct, max_distance, store), store
        )
        labeled = distinct.join(roots, "id", "left").selectExpr(
            "fingerprint", "coalesce(root, id) AS component_id"
        )
        components = materialize(labeled, "fingerprint-components")
    return salted_left_join(doc_hashes, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    rows = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "struct(*) AS document"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("document.*").union(docs.filter("doc_id IS NULL"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    sizes = np.minimum(n_words, shingle_words).repeat(n_shingles)
    tokens = words.cast(pa.binary()).take(
        concat_ranges(concat_ranges(word_offsets[:-1], n_shingles), sizes)
    )
    shingles = pc.binary_join(
        to_list_array(tokens, lengths_to_offsets(sizes)), b" "
    ).to_numpy(zero_copy_only=False)

    bits = np.unpackbits(hash_strings(shingles).view(np.uint8)).reshape(
        -1, FINGERPRINT_BITS
    )
    bit_counts = [
        bits[start:stop].sum(axis=0, dtype=np.int32)
        for start, stop in pairwise(lengths_to_offsets(n_shingles))
    ]
    return [np.packbits(np.array(bit_counts) > n_shingles[:, None] // 2).view(np.int64)]


def _build_wildcard_masks(max_distance: int) -> list[dict]:
    """Return each bit's `wildcard`, a `mask` for the rest of its segment, and whether it is the first bit (`leads`)."""

    def to_int64(bits: int) -> int:
        return bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)

    n_segments = max_distance // 2 + 1
    return [
        {
            "wildcard": to_int64(1 << bit),
            "mask": to_int64((1 << stop) - (1 << start) - (1 << bit)),
            "leads": bit == start,
        }
        for start, stop in pairwise(
            FINGERPRINT_BITS * segment // n_segments
            for segment in range(n_segments + 1)
        )
        for bit in range(start, stop)
    ]


def _find_links(distinct: DataFrame, max_distance: int, store: Store) -> DataFrame:
    """Return enough links between ids to connect all distinct fingerprints within `max_distance` of each other."""
    variants = array_literal(
        _build_wildcard_masks(max_distance),
        "array<struct<wildcard: bigint, mask: bigint, leads: boolean>>",
    )
    entries = (
        distinct.repartition(get_shuffle_partitions(distinct.sparkSession), "id")
        .select("*", F.inline(variants))
        .withColumn("bucket", F.expr("xxhash64(wildcard, fingerprint & mask)"))
    )
    # Identical segments collide on every variant but only need to be compared once. Keep a non-leading variant's
    # bucket only if it contains both values of the wildcard bit.
    values_seen = "bit_or(CASE WHEN leads THEN 3 WHEN fingerprint & wildcard = 0 THEN 1 ELSE 2 END) AS seen"
    buckets = entries.groupBy("bucket").agg(
        *parse_expressions("count(*) AS n", values_seen)
    )
    candidate_buckets = store(
        buckets.filter("n > 1 AND seen = 3").select("bucket", "n")
    )
    members = entries.join(candidate_buckets, "bucket").selectExpr(
        "bucket", "id", "fingerprint", "n AS n_left", "n AS n_right"
    )
    tiles = join_in_tiles(members, members, ["id", "fingerprint"], TILE_ROWS).filter(
        "tile_row <= tile_column"
    )
    return map_batches(
        tiles.select("left", "right"),
        partial(_verify_candidates, max_distance=max_distance),
        LINK_COLUMNS,
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compute pairwise Hamming distances in each tile and yield a spanning forest of the matching pairs."""
    for batch in batches:
        n_left, n_right = (
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        )
        for rows in iter_bounded_slices(
            lengths_to_offsets(n_left * n_right), PAIRS_PER_BATCH
        ):
            (left_ids, left), (right_ids, right) = (
                [field.to_numpy() for field in side[rows].flatten().flatten()]
                for side in batch.columns
            )
            tile_ids = offsets_to_segment_ids(lengths_to_offsets(n_left[rows]))
            left_idx = offsets_to_segment_ids(
                lengths_to_offsets(n_right[rows][tile_ids])
            )
            right_idx = concat_ranges(
                lengths_to_offsets(n_right[rows])[tile_ids], n_right[rows][tile_ids]
            )
            is_match = (
                np.bitwise_count((left[left_idx] ^ right[right_idx]).view(np.uint64))
                <= max_distance
            )
            yield contract_to_stars(
                left_ids[left_idx[is_match]], right_ids[right_idx[is_match]]
            )
