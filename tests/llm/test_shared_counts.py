from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comeback.llm import shared_counts
from comeback.llm.scratch import scratch_tables
from comeback.llm.shared_counts import (
    build_shard_requests,
    aggregate_counts,
    unpack_uints,
)


def test_aggregates_hot_keys_with_bounded_fan_in(spark, monkeypatch):
    n_senders, fan_in = 200, 6

    class SizeLimitedGroup(shared_counts._Group):
        def __init__(self, requests: pa.Table):
            if len(requests) > 3 * fan_in:
                raise ValueError(f"One group has {len(requests)} requests")
            super().__init__(requests)

    monkeypatch.setattr(shared_counts, "FAN_IN", fan_in)
    monkeypatch.setattr(shared_counts, "_Group", SizeLimitedGroup)
    rng = np.random.default_rng(0)
    rare_keys = rng.integers(2**64, size=900, dtype=np.uint64)
    hot_keys = np.array([0, 2**64 - 1], np.uint64)
    keys = [np.union1d(rng.choice(rare_keys, 12), hot_keys) for _ in range(n_senders)]
    counts = [rng.choice([0, 1, 70_000], len(sender_keys)) for sender_keys in keys]
    expected = Counter()
    for sender_keys, sender_counts in zip(keys, counts):
        expected.update(dict(zip(sender_keys.tolist(), sender_counts.tolist())))

    def build_requests(n_shards: int):
        batches = [
            build_shard_requests(sender, keys[sender], counts[sender], n_shards)
            for sender in range(n_senders)
        ]
        return spark.createDataFrame(pa.Table.from_batches(batches).combine_chunks())

    with scratch_tables(spark, "counts") as store:
        responses = (
            aggregate_counts(build_requests, n_senders, 20, store)
            .toArrow()
            .sort_by("shard")
        )
    for sender, sender_keys in enumerate(keys):
        totals = unpack_uints(responses.filter(pc.field("sender") == sender)["counts"])
        assert totals.tolist() == [expected[key] for key in sender_keys.tolist()]
    assert pc.sum(responses["n_total"]).as_py() == expected.total()
    assert pc.sum(responses["n_distinct"]).as_py() == len(+expected)
