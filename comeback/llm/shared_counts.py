"""Tree aggregation that gives each corpus block the global counts of its keys (based on Brants et al., 2007).

Each block sends its distinct 64-bit keys and their counts, range-partitioned into shards, and receives the totals
in the same order. The most frequent words occur in nearly every block, so aggregating them in a single task would
cause skew. Instead, each group merges one shard's requests from a bounded number of senders and forwards them as a
single sender, split into narrower shards. Each group therefore holds about one block's worth of keys regardless of
the key distribution, and messages stay large. The tree depth is logarithmic in the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.arrays import lengths_to_offsets, run_offsets
from comeback.llm.joins import get_shuffle_partitions
from comeback.llm.scratch import Store

# Approximate maximum number of senders merged by one group. It does not affect results.
FAN_IN = 1024

REQUEST_SCHEMA = "shard int, sender bigint, keys binary, counts binary"
_REPLY_SCHEMA = (
    "shard int, sender bigint, counts binary, n_total bigint, n_distinct bigint"
)


def build_shard_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Split a sender's ascending keys and their counts into `REQUEST_SCHEMA` rows, one per non-empty shard."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    offsets = run_offsets(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]].astype(np.int32),
            "sender": np.full(len(offsets) - 1, sender, np.int64),
            "keys": [pack_uints(keys[start:stop]) for start, stop in pairwise(offsets)],
            "counts": [
                pack_uints(counts[start:stop]) for start, stop in pairwise(offsets)
            ],
        }
    )


def aggregate_counts(
    build_requests: Callable[[int], DataFrame],
    n_senders: int,
    n_shards: int,
    store: Store,
) -> DataFrame:
    """Sum counts by key across at least `n_shards` shards and return one reply per request.

    `build_requests` takes a shard count and returns the requests. Each reply has the `shard` and `sender` of its
    request, and the global totals in `counts`. Rows with a null sender hold partial sums of `n_total` (the sum of
    all counts) and `n_distinct` (the number of keys with a nonzero total).
    """
    n_levels = max(1, math.ceil(math.log(max(n_senders, 1), FAN_IN)))
    fan_in, fan_out = (math.ceil(n ** (1 / n_levels)) for n in (n_senders, n_shards))

    def aggregate_level(requests: DataFrame, level: int) -> DataFrame:
        n_partitions = get_shuffle_partitions(requests.sparkSession)
        if level == n_levels:
            return store(
                requests.repartitionById(n_partitions, "shard")
                .groupBy("shard")
                .applyInArrow(_sum_requests, _REPLY_SCHEMA)
            )
        relay_id = F.pmod(F.xxhash64("sender"), F.lit(-(-n_senders // fan_in**level)))
        groups = requests.withColumn("relay", relay_id).groupBy("shard", "relay")
        merged_requests = groups.applyInArrow(
            lambda table: _merge_requests(table, fan_out ** (level + 1)), REQUEST_SCHEMA
        )
        replies = aggregate_level(merged_requests, level + 1)
        relay_replies = replies.filter("sender IS NOT NULL").withColumn(
            "wider", F.expr(f"int(shard div {fan_out})")
        )
        routed_replies = groups.cogroup(
            relay_replies.groupBy("wider", "sender")
        ).applyInArrow(_route_replies, _REPLY_SCHEMA)
        return store(routed_replies.union(replies.filter("sender IS NULL")))

    return aggregate_level(build_requests(fan_out), 1)


def pack_uints(values: np.ndarray) -> bytes:
    """Encode unsigned integers as a width header followed by little-endian byte planes, which compress well."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return (
        bytes([width])
        + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    )


def unpack_uints(packed: Iterable[pa.BinaryScalar]) -> np.ndarray:
    """Decode buffers produced by `pack_uints` into one concatenated array."""
    planes = [
        data[1:].reshape(data[0], -1)
        for data in (np.frombuffer(part.as_buffer(), np.uint8) for part in packed)
    ]
    offsets = lengths_to_offsets([part.shape[1] for part in planes])
    value_bytes = np.zeros((offsets[-1], 8), np.uint8)
    for part, (start, stop) in zip(planes, pairwise(offsets)):
        for byte_index, plane in enumerate(part):
            value_bytes[start:stop, byte_index] = plane
    return value_bytes.view("<u8").ravel()


class _Group:
    """A group of requests for one shard, with their distinct `keys`."""

    def __init__(self, requests: pa.Table):
        request_keys = [unpack_uints([packed]) for packed in requests["keys"]]
        self._requests = requests
        self._offsets = lengths_to_offsets([len(part) for part in request_keys])
        self.keys, self._places = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )

    def sums(self) -> np.ndarray:
        """Sum the counts for each distinct key."""
        return np.bincount(
            self._places, unpack_uints(self._requests["counts"]).astype(np.float64)
        ).astype(np.int64)

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Build one reply per request from the per-key totals."""
        packed_totals = pa.array(
            [
                pack_uints(part)
                for part in np.split(totals[self._places], self._offsets[1:-1])
            ]
        )
        nulls = pa.nulls(len(packed_totals), pa.int64())
        routing_columns = {name: self._requests[name] for name in ("shard", "sender")}
        return pa.table(
            {
                **routing_columns,
                "counts": packed_totals,
                "n_total": nulls,
                "n_distinct": nulls,
            }
        )


def _merge_requests(requests: pa.Table, n_shards: int) -> pa.Table:
    group = _Group(requests)
    return pa.table(
        build_shard_requests(
            requests["relay"][0].as_py(), group.keys, group.sums(), n_shards
        )
    )


def _sum_requests(requests: pa.Table) -> pa.Table:
    group = _Group(requests)
    replies = group.replies(totals := group.sums())
    summary = {
        "n_total": int(totals.sum()),
        "n_distinct": int(np.count_nonzero(totals)),
    }
    return pa.concat_tables([replies, pa.Table.from_pylist([summary], replies.schema)])


def _route_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    return _Group(requests).replies(unpack_uints(replies.sort_by("shard")["counts"]))
