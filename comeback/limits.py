"""Limits on collected data and other size settings, configurable through the Spark session."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A Spark config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum keys or header names that get their own column. Less frequent ones go to a long-format table.
MAX_COLUMNS = Limit("spark.comeback.maxColumns", 1_000)

# Maximum cardinality of an encoded categorical column. Each value becomes a feature, so exceeding it is an error.
MAX_CATEGORIES = Limit("spark.comeback.maxCategories", 10_000)

# Maximum nodes in a tree model, which is copied to every executor. The default takes about 480 MB.
# Larger models are rejected.
MAX_TREE_NODES = Limit("spark.comeback.maxTreeNodes", 10_000_000)

# Maximum total leaves across forest trees trained concurrently. Remaining trees wait until those have finished.
MAX_GROWING_LEAVES = Limit("spark.comeback.maxGrowingLeaves", 3_000_000)

# Minimum bucket count for a new upsert table. The session's shuffle partition count is used if it is larger.
TABLE_BUCKETS = Limit("spark.comeback.tableBuckets", 8)
