"""Exact substring deduplication: remove every passage that occurs earlier in the corpus (Lee et al., 2022).

A window is a fixed-length byte string. A byte is removed if any window covering it has an earlier occurrence.
A corpus-wide suffix array would not fit in one task, but identical windows share an anchor, so one suffix array
per anchor is enough:

1. Shuffle only the anchor hashes. Windows whose anchor occurs once are first occurrences.
2. Split the remaining text into fragments, one per run of windows sharing an anchor. Deduplicate the fragments,
   keeping the earliest, so downstream cost does not grow with the number of copies.
3. Suffix-sort each anchor's fragments together to find the first occurrences among their windows.
   If an anchor has too many fragments, split them again using longer anchors.

Any window not identified as a first occurrence is a duplicate, which avoids a skewed join back on hot anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.errors import ComebackError
from comeback.functions.columns import parse_expressions, quoted, require_columns
from comeback.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from comeback.llm.batches import split_batches, map_batches, rebatch_by_key
from comeback.llm.joins import get_shuffle_partitions
from comeback.llm.scratch import Store, scratch_tables, materialize
from comeback.llm.windows import (
    WindowRuns,
    split_into_anchor_runs,
    find_first_occurrences,
)
from comeback.sources.tables import repartition_if_small

WINDOW_BYTES = 100
MAX_WINDOW_BYTES = 1 << 16

# Anchor lengths as fractions of the window. At 1.0, an anchor is a full window and has only one fragment.
ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 1.0)

# Limits on per-task memory and iteration count. They do not affect results.
PASSAGE_WINDOWS = 1 << 14
HASHED_BYTES = 1 << 16
SORTED_BYTES = 1 << 19
MAX_ANCHOR_BYTES = 1 << 13

_RUN_SCHEMA = "doc_id bigint, start int, stop int"


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` byte spans and `kept` bytes.

    Occurrences are ordered by `doc_id` and then by start offset, and may overlap. Windows are compared on the
    original input and never cross document boundaries. Null text is treated as empty, and text shorter than the
    window is kept. Rows that share an id count as one document: each is returned, and a window position is kept if
    it is a first occurrence in any of them. Rows with a null id cannot be ordered, so they are left intact and do
    not affect other rows. Empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"], "The table of documents")
    return _with_kept_spans(docs.select("doc_id", "text"), window).selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        f"{_complement_spans('spans', 'length(bytes)')} AS removed",
        f"binary({_concat_spans('span.start', 'span.stop')}) AS kept",
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeated_passages`, along with any UTF-8 characters they partially cover."""

    def count_continuation_bytes(position: str, direction: str) -> str:
        checks = (
            f"substring(bytes, {position} {direction} {n} + 1, 1) BETWEEN X'80' AND X'BF'"
            for n in range(3)
        )
        return (
            "CASE "
            + " ".join(f"WHEN NOT {check} THEN {n}" for n, check in enumerate(checks))
            + " ELSE 3 END"
        )

    start = f"span.start + {count_continuation_bytes('span.start', '+')}"
    stop = f"span.stop - {count_continuation_bytes('span.stop', '-')}"
    text = F.expr(f"if(document.text IS NULL, NULL, {_concat_spans(start, stop)})")
    deduplicated = _with_kept_spans(docs, window).select("document", text.alias("text"))
    return deduplicated.select(
        *(
            name if name == "text" else f"document.{quoted(name)}"
            for name in docs.columns
        )
    )


def _with_kept_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each row as a `document` struct, with its `doc_id`, its text as `bytes` and the byte `spans` to keep."""
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ComebackError(
            f"The window must have 1 to {MAX_WINDOW_BYTES:,} bytes, not {window}"
        )
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS document")
    bytes_expr = "binary(coalesce(document.text, '')) AS bytes"
    is_eligible = f"doc_id IS NOT NULL AND length(bytes) >= {window}"
    first_runs = _find_first_occurrence_runs(
        repartition_if_small(keyed_docs.selectExpr("doc_id", bytes_expr)).filter(
            is_eligible
        ),
        window,
    )
    # The duplicate window before a first-occurrence run overlaps its start, and the next one begins at its stop.
    uncovered_spans = f"""transform(coalesce(runs, array()), run -> named_struct(
        'start', if(run.start = 0, 0, run.start + {window - 1}),
        'stop', if(run.stop + {window} > length(bytes), length(bytes), run.stop)))"""
    spans = f"if({is_eligible}, {uncovered_spans}, array(named_struct('start', 0, 'stop', length(bytes))))"
    joined = keyed_docs.join(first_runs, "doc_id", "left").selectExpr("*", bytes_expr)
    return joined.withColumn(
        "spans", F.expr(f"filter({spans}, span -> span.start < span.stop)")
    )


def _find_first_occurrence_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the sorted `runs` of first-occurrence windows for each `doc_id` that has any."""
    anchor_lengths = sorted(
        {max(1, round(ratio * window)) for ratio in ANCHOR_LENGTH_RATIOS}
    )
    n_windows = f"length(bytes) - {window - 1}"
    with scratch_tables(texts.sparkSession, "passages") as store:
        all_passages = _extract_passages(
            texts, f"array(named_struct('start', 0, 'stop', {n_windows}))", window
        )
        unique_runs = store(
            _merged(_find_unique_anchor_runs(all_passages, window, anchor_lengths[0]))
        )
        remaining_runs = _complement_spans("coalesce(runs, array())", n_windows)
        candidates = _extract_passages(
            texts.join(unique_runs, "doc_id", "left"), remaining_runs, window
        )
        first_runs = _find_runs_by_suffix_arrays(
            candidates, window, anchor_lengths, store
        )
        return materialize(
            _merged(first_runs.union(unique_runs.selectExpr("doc_id", "inline(runs)"))),
            "first-windows",
        )


def _extract_passages(texts: DataFrame, runs: str, window: int) -> DataFrame:
    """Extract the `start` offset and `bytes` of each run of windows, splitting long runs into overlapping passages."""
    return (
        texts.selectExpr("doc_id", "bytes", f"inline({runs})")
        .selectExpr(
            "doc_id",
            "bytes",
            "stop",
            f"explode(sequence(start, stop - 1, {PASSAGE_WINDOWS})) AS start",
        )
        .selectExpr(
            "doc_id",
            "start",
            f"substring(bytes, start + 1, least(stop - start, {PASSAGE_WINDOWS}) + {window - 1}) AS bytes",
        )
        .filter(f"length(bytes) >= {window}")
    )


def _find_unique_anchor_runs(
    passages: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in split_batches(batches, "bytes", HASHED_BYTES):
            runs, hashes, anchor_repeats = split_into_anchor_runs(
                *flatten_binary_array(chunk["bytes"]), window, anchor_length
            )
            yield *_to_document_offsets(chunk, runs), hashes, 1 + anchor_repeats

    by_anchor = map_batches(
        passages, extract_anchors, f"{_RUN_SCHEMA}, anchor bigint, n_places bigint"
    ).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        *(F.min(name).alias(name) for name in ("doc_id", "start", "stop")),
        F.sum("n_places").alias("n"),
    )
    return anchor_counts.filter("n = 1").select("doc_id", "start", "stop")


def _find_runs_by_suffix_arrays(
    passages: DataFrame, window: int, anchor_lengths: Sequence[int], store: Store
) -> DataFrame:
    fragment_dfs = []
    for anchor_length in anchor_lengths:
        fragments = store(_deduplicate_fragments(passages, window, anchor_length))
        anchor_sizes = fragments.groupBy("anchor").agg(
            F.expr("sum(length(bytes)) AS anchor_bytes")
        )
        large_anchors = store(
            anchor_sizes.filter(f"anchor_bytes > {MAX_ANCHOR_BYTES // 8}")
        )
        sized_fragments = fragments.join(large_anchors, "anchor", "left")
        is_oversized = F.expr(
            f"anchor_bytes > {MAX_ANCHOR_BYTES} AND {anchor_length < window}"
        ).eqNullSafe(True)
        fragment_dfs.append(sized_fragments.filter(~is_oversized))
        if large_anchors.filter(is_oversized).isEmpty():
            break
        passages = sized_fragments.filter(is_oversized).select(
            "doc_id", "start", "bytes"
        )

    partitioned = reduce(DataFrame.union, fragment_dfs).repartition(
        get_shuffle_partitions(passages.sparkSession), "anchor"
    )
    # A batch of anchors takes as many suffix-sort steps as its largest anchor, so batch the large ones together.
    sorted_fragments = partitioned.sortWithinPartitions(
        "anchor_bytes", "anchor", "doc_id", "start"
    )
    return map_batches(
        sorted_fragments, partial(_sort_suffixes, window=window), _RUN_SCHEMA
    )


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Sequence]:
    """Yield first-occurrence runs per anchor. Anchors with one occurrence left have no duplicates and skip the sort."""
    for fragments in rebatch_by_key(
        split_batches(batches, "bytes", SORTED_BYTES // 4), "anchor", SORTED_BYTES
    ):
        group_sizes = np.diff(run_offsets(fragments["anchor"].to_numpy()))
        needs_sort = (group_sizes > 1).repeat(group_sizes) | fragments[
            "recurs"
        ].to_numpy(zero_copy_only=False)
        yield fragments.select(["doc_id", "start", "stop"]).filter(~needs_sort).columns
        if len(candidates := fragments.filter(needs_sort)):
            group_offsets = run_offsets(candidates["anchor"].to_numpy())
            yield _to_document_offsets(
                candidates,
                find_first_occurrences(
                    *flatten_binary_array(candidates["bytes"]), group_offsets, window
                ),
            )


def _deduplicate_fragments(
    passages: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Extract one fragment per run of windows sharing an `anchor`, keeping only the earliest copy of each."""

    def extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in split_batches(
            batches,
            "bytes",
            max(1, HASHED_BYTES * (window - anchor_length + 1) // window),
        ):
            data, offsets = flatten_binary_array(chunk["bytes"])
            runs, hashes, anchor_repeats = split_into_anchor_runs(
                data, offsets, window, anchor_length
            )
            lengths = runs.stop - runs.start + window - 1
            fragment_bytes = data[
                concat_ranges(offsets[runs.row] + runs.start, lengths)
            ]
            yield *_to_document_offsets(
                chunk, runs
            ), hashes, anchor_repeats, to_binary_array(
                fragment_bytes, lengths_to_offsets(lengths)
            )

    fragments = map_batches(
        passages,
        extract_fragments,
        f"{_RUN_SCHEMA}, anchor bigint, recurs boolean, bytes binary",
    )
    earliest = fragments.groupBy("anchor", "recurs", "bytes").agg(
        F.expr("min(struct(doc_id, start, stop)) AS place")
    )
    return earliest.select("anchor", "place.*", "recurs", "bytes")


def _to_document_offsets(passages: pa.RecordBatch, runs: WindowRuns) -> Sequence:
    base_offsets = passages["start"].to_numpy()[runs.row]
    return (
        passages["doc_id"].take(runs.row),
        base_offsets + runs.start,
        base_offsets + runs.stop,
    )


def _merged(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into a sorted array, merging adjacent or overlapping runs."""
    boundaries = parse_expressions(
        "sort_array(collect_list(start)) AS starts",
        "sort_array(collect_list(stop)) AS stops",
    )
    merged = """zip_with(
        filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true)),
        filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true)),
        (start, stop) -> named_struct('start', start, 'stop', stop))"""
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(*boundaries)
        .selectExpr("doc_id", f"{merged} AS runs")
    )


def _complement_spans(spans: str, length: str) -> str:
    """Build a SQL expression for the complement of the sorted `spans` within the range 0 to `length`."""
    return f"""filter(zip_with(array_prepend({spans}.stop, 0), array_append({spans}.start, {length}),
        (start, stop) -> named_struct('start', start, 'stop', stop)), gap -> gap.start < gap.stop)"""


def _concat_spans(start: str, stop: str) -> str:
    """Build a SQL expression that concatenates the bytes of all `spans`.

    Uses strings because Spark concatenates them in linear time and does not validate their encoding.
    """
    return f"concat_ws('', transform(spans, span -> string(substring(bytes, {start} + 1, {stop} - ({start})))))"
