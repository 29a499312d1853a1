from __future__ import annotations

import numpy as np
import pytest

from comeback.llm import queries, similar_embeddings
from comeback.llm.cross_polytope import normalize_rows
from comeback.llm.similar_embeddings import find_near_duplicate_vectors
from comeback.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_embeddings(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_local_dataframe(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )


def build_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_rows(vectors)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_counts_are_exact_for_duplicates_and_dense_cluster(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(similar_embeddings, "TILE_ROWS", 32)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 64))[
        np.append(np.zeros(200, int), rng.integers(150, size=400))
    ]
    vectors = (
        centroids + rng.choice([0, 0.08], (600, 1)) * rng.normal(size=centroids.shape)
    ).astype(np.float32)
    labels = rng.integers(2, size=600)
    make_embeddings(spark, vectors, labels).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    adjacency = build_adjacency_matrix(vectors, labels)
    roots = components(range(600), zip(*adjacency.nonzero()))
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_embeddings(spark, str(tmp_path)))
        == expected
    )


@pytest.mark.parametrize("length", [24, 200])
def test_finds_pairs_just_above_similarity_threshold_and_none_below(spark, length):
    base, orthogonal = np.random.default_rng(length).normal(size=(2, 800, length))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.resize([0.9301, 0.9299], (800, 1))
    vectors = np.vstack(
        [base, 5 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    ).astype(np.float32)
    labels = np.zeros(len(vectors), int)
    actual = np.array(
        collect_sorted_rows(
            find_near_duplicate_vectors(make_embeddings(spark, vectors, labels)),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    expected = build_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, invalid_vectors[vec_id // 2], 1) for vec_id in range(12)] + [
        (12, [1, 2], None),
        (13, [1, 2], None),
    ]
    rows += [
        (20, [1, 2], 1),
        (20, [1, 2], 1),
        (21, [1e30, 2e30], 1),
        (22, [1, 2], 2),
        (23, [1, 2, 0], 1),
    ]
    rows += [(24, [-1, -2], 1), (None, [1, 2], 1)]
    df = create_local_dataframe(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS digest", "3 AS vector", "4 AS kept"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 22, 23, 24)]
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )
    assert (
        find_near_duplicate_vectors(
            create_local_dataframe(spark, [], EMBEDDING_SCHEMA)
        ).count()
        == 0
    )
