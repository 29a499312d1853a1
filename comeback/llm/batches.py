"""Helpers for applying vectorized functions to Arrow batches in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.functions.columns import require_columns
from comeback.llm.arrays import flatten_binary_array, run_offsets, iter_bounded_slices
from comeback.sources.tables import repartition_if_small

# Vectorized code uses tens of bytes of memory per byte of text, so batches are split into chunks of this size.
CHUNK_BYTES = 2 << 20


def sanitize_utf8(text: Column) -> Column:
    """Return valid UTF-8 text, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, sanitized `text` and any extra columns, repartitioning small inputs to use all cores."""
    require_columns(df, ["doc_id", "text"], "The table of documents")
    return repartition_if_small(
        df.select(
            F.col("doc_id").cast("bigint"),
            sanitize_utf8(F.col("text")).alias("text"),
            *extra_cols,
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `limit` bytes in `column`. An oversized row gets its own chunk."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_bounded_slices(
                flatten_binary_array(batch[column])[1], limit
            )
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `key` into batches of about `min_bytes`, never splitting a key across batches."""
    pending, n_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            combined = pa.concat_batches(pending)
            last_group_start = int(run_offsets(combined[key].to_numpy())[-2])
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
            n_bytes = 0
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain sequences of arrays, casting them to the DDL `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(arrays), schema=arrow_schema)
            for arrays in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to the texts without a shuffle, returning `doc_id` and the columns in `schema`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            (chunk["doc_id"], *func(chunk["text"]))
            for chunk in split_batches(batches, "text")
        )

    return map_batches(select_texts(df), process_partition, f"doc_id bigint, {schema}")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap `func` as an Arrow UDF on a text column. Intended for results that are small relative to the input."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows])
                for rows in iter_bounded_slices(
                    flatten_binary_array(texts)[1], CHUNK_BYTES
                )
            ]
        )

    return lambda text: F.arrow_udf(process_batch, return_type)(sanitize_utf8(text))
