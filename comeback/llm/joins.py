"""Equi-joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_KEYS = ["bucket", "tile_row", "tile_column"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for explicitly repartitioning data that is small but costly to process."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to a lookup table with one row per key, salting each key to spread its rows across partitions.

    A `lookup` row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def join_in_tiles(
    left: DataFrame, right: DataFrame, columns: Sequence[str], tile_rows: int
) -> DataFrame:
    """Join on `bucket` without materialising pairs: each output row holds up to roughly `tile_rows` rows per side.

    Both sides need `bucket`, a row `id`, and the bucket sizes `n_left` and `n_right`. Large buckets are split into
    a grid of tiles that are distributed across tasks, and each pair falls in exactly one tile. The result has the
    `TILE_KEYS` columns and the arrays `left` and `right`, whose elements are structs of `columns`. Tiles are sorted
    by key, so a retried task sees the same batches.
    """

    def build_tiles(
        df: DataFrame, side: str, other_side: str, own_axis: str, other_axis: str
    ) -> DataFrame:
        tiled = df.selectExpr(
            "*",
            f"pmod(xxhash64(id), ceil(n_{side} / {tile_rows})) AS {own_axis}",
            f"explode(sequence(0L, ceil(n_{other_side} / {tile_rows}) - 1)) AS {other_axis}",
        )
        partitioned = tiled.repartition(
            get_shuffle_partitions(df.sparkSession), *TILE_KEYS
        )
        return partitioned.groupBy(*TILE_KEYS).agg(
            F.collect_list(F.struct(*columns)).alias(side)
        )

    return build_tiles(left, "left", "right", "tile_row", "tile_column").join(
        build_tiles(right, "right", "left", "tile_column", "tile_row").hint("merge"),
        TILE_KEYS,
    )
