"""Near-duplicate embedding detection using cross-polytope LSH, with candidates verified by exact cosine similarity.

Exact duplicates are hashed once. Only ids are bucketed; vectors are joined back for the few buckets with candidates.
Large buckets are verified in tiles across tasks, which return counts and a spanning forest instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.errors import ComebackError
from comeback.functions.columns import parse_expressions, quoted, require_columns
from comeback.llm.arrays import flatten_list_array, to_list_array, lengths_to_offsets
from comeback.llm.batches import map_batches
from comeback.llm.components import find_connected_components, contract_to_stars
from comeback.llm.cross_polytope import HashTables, normalize_rows
from comeback.llm.joins import join_in_tiles, salted_left_join, get_shuffle_partitions
from comeback.llm.scratch import Store, scratch_tables, materialize

MIN_COSINE = 0.93
RECALL = 0.995

TILE_ROWS = 512

_MEMBER_COLUMNS = ["id", "copies", "vector", "codes"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    recall: float = RECALL,
) -> DataFrame:
    """Return each `vec_id` with its degree (`n_links`), the smallest id in its component (`component_id`), and `kept`.

    Two `embedding` values are linked if they have the same dimension and `within` value, and cosine similarity of at
    least `min_cosine`. There are no false positives. A pair at the threshold is found with probability `recall`, more
    similar pairs with higher probability, and exact duplicates always. A vector has no links if it is null, empty or
    zero, has a null or non-finite element, or its `within` value is null. Rows are deduplicated by id, using one of
    their valid vectors, and rows with a null id are dropped. Empty input returns an empty result.
    """
    require_columns(
        embeddings,
        ["vec_id", "embedding", *filter(None, [within])],
        "The table of embeddings",
    )
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ComebackError(
            "The cosine must be above 0 and at most 1, and the recall between 0 and 1"
        )
    scope = quoted(within) if within else "0"
    is_valid = f"""{scope} IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('Infinity'))"""
    rows = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding AS vector",
        f"xxhash64({scope}, size(embedding)) AS scope",
        f"if({is_valid}, array(xxhash64({scope}, embedding), xxhash64(embedding, {scope})), NULL) AS digest",
    )
    with scratch_tables(embeddings.sparkSession, "embeddings") as store:
        id_digests = store(rows.groupBy("vec_id").agg(F.max("digest").alias("digest")))
        digest_counts = id_digests.filter("digest IS NOT NULL").groupBy("digest")
        digest_counts = digest_counts.agg(
            *parse_expressions("min(vec_id) AS id", "count(*) AS copies")
        )
        vectors = (
            rows.filter("digest IS NOT NULL").drop("vec_id").dropDuplicates(["digest"])
        )
        distinct = store(vectors.join(digest_counts, "digest"))

        links = store(_find_verified_links(distinct, min_cosine, recall, store))
        degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        roots = find_connected_components(
            links.filter("root < id").select("id", "root"), store
        )
        by_digest = (
            distinct.join(degrees, "id", "left")
            .join(roots, "id", "left")
            .selectExpr(
                "digest",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
                "coalesce(root, id) AS root",
            )
        )
        result = salted_left_join(id_digests, by_digest, "digest", "vec_id").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        return materialize(result, "vector-components").selectExpr(
            "*", "vec_id = component_id AS kept"
        )


def _find_verified_links(
    distinct: DataFrame, min_cosine: float, recall: float, store: Store
) -> DataFrame:
    """Return partial `n_links` counts for every linked `id`, each with a `root` in the same component."""
    n_vectors, max_dimension = distinct.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    tables = HashTables.for_recall(n_vectors, max_dimension, min_cosine, recall)

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), tables.n_tables, tables.n_probes), np.int64)
        for dim in np.unique(dimensions):
            mask = dimensions == dim
            codes[mask] = tables.codes(
                normalize_rows(
                    flatten_list_array(vectors.filter(mask))[0].reshape(-1, dim)
                )
            )
        return to_list_array(
            codes.ravel(), np.arange(len(codes) + 1) * tables.n_tables * tables.n_probes
        )

    repartitioned = distinct.drop("digest").repartition(
        get_shuffle_partitions(distinct.sparkSession), "id"
    )
    hashed = store(
        repartitioned.withColumn(
            "codes", F.arrow_udf(hash_vectors, "array<bigint>")("vector")
        )
    )
    # The low bits of a bucket key store the hash table index.
    table_index = f"(place div {tables.n_probes})"
    probes = hashed.selectExpr(
        "id", "scope", "posexplode(codes) AS (place, code)"
    ).selectExpr(
        "id",
        f"shiftleft(xxhash64(scope, code), {tables.n_tables.bit_length()}) + {table_index} AS bucket",
        f"place % {tables.n_probes} = 0 AS is_home",
    )
    # A pair is a candidate when the vector with the smaller id probes the other's home bucket.
    sizes = parse_expressions("count(*) AS n_left", "count_if(is_home) AS n_right")
    buckets = probes.groupBy("bucket").agg(
        *sizes, F.expr("min(id) < max(if(is_home, id, NULL)) AS has_pair")
    )
    candidate_buckets = store(buckets.filter("has_pair").drop("has_pair"))
    members = store(probes.join(candidate_buckets, "bucket")).join(hashed, "id")
    tiles = join_in_tiles(
        members, members.filter("is_home"), _MEMBER_COLUMNS, TILE_ROWS
    )
    verify = partial(_verify_candidates, tables=tables, min_cosine=min_cosine)
    return map_batches(tiles, verify, "id bigint, root bigint, n_links bigint")


class _TileSide(NamedTuple):
    """The bucket members on the left or right side of a join tile."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray


def _iter_tile_sides(tiles: pa.ListArray, n_tables: int) -> Iterator[_TileSide]:
    ids, copies, vectors, codes = tiles.flatten().flatten()
    ids, copies, (elements, offsets) = (
        ids.to_numpy(),
        copies.to_numpy(),
        flatten_list_array(vectors),
    )
    codes = codes.flatten().to_numpy().reshape(len(ids), n_tables, -1)
    for start, stop in pairwise(
        lengths_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    ):
        matrix = elements[offsets[start] : offsets[stop]].reshape(stop - start, -1)
        yield _TileSide(ids[start:stop], copies[start:stop], matrix, codes[start:stop])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], tables: HashTables, min_cosine: float
) -> Iterator[Sequence]:
    for batch in batches:
        table_indices = batch["bucket"].to_numpy() % (1 << tables.n_tables.bit_length())
        sides = (
            _iter_tile_sides(batch[name], tables.n_tables) for name in ("left", "right")
        )
        links, counts = [], []
        for table_index, left, right in zip(table_indices.tolist(), *sides):
            left_idx, right_idx = _find_new_links(table_index, left, right, min_cosine)
            if len(left_idx):
                links.append(
                    contract_to_stars(left.ids[left_idx], right.ids[right_idx])
                )
                counts.append(
                    (
                        left.ids,
                        np.bincount(left_idx, right.copies[right_idx], len(left.ids)),
                    )
                )
                counts.append(
                    (
                        right.ids,
                        np.bincount(right_idx, left.copies[left_idx], len(right.ids)),
                    )
                )
        if links:
            member_ids, partial_counts = map(np.concatenate, zip(*counts))
            ids, inverse = np.unique(member_ids, return_inverse=True)
            leaves, leaf_roots = contract_to_stars(*map(np.concatenate, zip(*links)))
            roots = ids.copy()
            roots[ids.searchsorted(leaves)] = leaf_roots
            yield ids, roots, np.bincount(inverse, partial_counts).astype(np.int64)


def _find_new_links(
    table_index: int, left: _TileSide, right: _TileSide, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's matching pairs that did not collide in an earlier hash table, so each link is counted once."""
    left_idx, right_idx = (left.ids[:, None] < right.ids).nonzero()
    for earlier_table in range(table_index):
        is_new = (
            left.codes[left_idx, earlier_table]
            != right.codes[right_idx, earlier_table, :1]
        ).all(axis=1)
        left_idx = left_idx[is_new]
        right_idx = right_idx[is_new]
        if not len(left_idx):
            return left_idx, right_idx
    is_match = (normalize_rows(left.vectors) @ normalize_rows(right.vectors).T)[
        left_idx, right_idx
    ] >= min_cosine
    return left_idx[is_match], right_idx[is_match]
