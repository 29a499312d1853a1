"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.batches import map_batches, rebatch_by_key
from comeback.llm.scratch import Store

LINK_COLUMNS = "id bigint, root bigint"

# Target size in bytes of each batch of edges that a task contracts.
CONTRACTED_BYTES = 16 << 20


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each id to the smallest id in its component, preserving connectivity."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(ids))
    return ids[is_leaf], ids[parent[is_leaf]]


def find_connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each id to the smallest id in its component, given edges from an `id` to a smaller `root`.

    The smallest id itself has no output row. Edges are only grouped by their larger endpoint, and the smaller
    endpoint is aggregated before the shuffle, so the root of a huge component does not become a hot key.
    """
    while True:
        edges_df = store(
            map_batches(
                edges_df.repartition("id").sortWithinPartitions("id"),
                _contract,
                LINK_COLUMNS,
            )
        )
        roots_by_id = edges_df.union(edges_df.selectExpr("root", "root")).groupBy("id")
        root_bounds_df = roots_by_id.agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        root_updates_df = store(
            root_bounds_df.filter("lowest < highest").selectExpr("id AS root", "lowest")
        )
        if root_updates_df.isEmpty():
            return edges_df
        edges_df = edges_df.join(root_updates_df, "root", "left").selectExpr(
            "id", "coalesce(lowest, root) AS root"
        )


def _contract(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for edges in rebatch_by_key(batches, "id", CONTRACTED_BYTES):
        yield contract_to_stars(edges["id"].to_numpy(), edges["root"].to_numpy())
