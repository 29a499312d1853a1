from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from comeback.llm import queries, simhash
from comeback.llm.components import find_connected_components
from comeback.llm.scratch import scratch_tables
from comeback.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    make_documents,
    split_lowercase_words,
    generate_text,
    add_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return components(
        fingerprints,
        (
            pair
            for pair in pairs
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count()
            <= max_distance
        ),
    )


def test_near_duplicate_query_matches_all_pairs_comparison(spark, tmp_path):
    near_duplicates = [
        f"{generate_text(600, seed % 5)} {generate_text(3, seed)}" for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        near_duplicates[0].upper(),
        "TWO\twords",
        generate_text(20_000, 9),
    ]
    add_conflicting_columns(make_documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in groups(fingerprints, 3).items()
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_texts(spark, str(tmp_path)))
        == expected
    )


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_finds_all_near_duplicates_in_chains_and_skewed_buckets(
    spark, monkeypatch, distance
):
    rng, fingerprints = random.Random(distance), []
    for _ in range(900):
        base = (
            rng.choice(fingerprints)
            if fingerprints and rng.random() < 0.9
            else rng.getrandbits(64)
        )
        flipped_bits = rng.sample(range(rng.choice([32, 64])), rng.randint(0, 5))
        fingerprints.append(base ^ sum(1 << bit for bit in flipped_bits))
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, enumerate(signed_fingerprints, -400), "doc_id bigint, fingerprint bigint"
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: fingerprints_df)
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    groups_df = simhash.find_near_duplicate_groups(
        fingerprints_df, max_distance=distance
    )
    assert dict(collect_sorted_rows(groups_df, "doc_id", "component_id")) == groups(
        dict(enumerate(fingerprints, -400)), distance
    )


def test_connected_components_handle_long_paths_and_large_star_across_partitions(spark):
    ids = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(ids, ids[1:]),
        *((n, n + 1) for n in range(2000, 2100)),
        *((5000, n) for n in range(3000, 3500)),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = create_local_dataframe(
        session, ((max(edge), min(edge)) for edge in edges), "id bigint, root bigint"
    )
    with scratch_tables(session, "test") as store:
        actual = collect_sorted_rows(find_connected_components(edges_df, store))
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(600, 0)
    other_text = generate_text(600, 1)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, other_text),
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(2,), (7,), (8,), (None,)]
    assert simhash.drop_near_duplicates(make_documents(spark, [])).count() == 0
