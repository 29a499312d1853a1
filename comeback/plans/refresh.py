"""Jobs that refresh stored tables after a re-crawl. Both are safe to interrupt and rerun."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import (
    CONTRIBUTOR,
    PULL_REQUEST_KEY,
    PULL_REQUEST_VERSION,
    PULL_REQUESTS,
)
from comeback.functions.columns import require_columns
from comeback.operators import cohort, versions
from comeback.operators.activity import ActivityLog
from comeback.operators.skew import broadcast_if_small
from comeback.sources.keyed_table import KeyedTable
from comeback.workspace import NO_COALESCE_CONF, checkpoint_and_count, tuned


def upsert_crawl(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert a crawl into the `pull_requests` table, keeping the latest version of each id.

    The first run creates the table. Stale records never overwrite newer ones, so batches can arrive out of
    order or be replayed. Returns the table with each row's `change_type`.
    """
    table = KeyedTable(spark, f"{output}/pull_requests", PULL_REQUEST_KEY)
    upsert_result = _upsert_crawl(spark.read.parquet(source), table)
    if upsert_result is None:
        return table.read().selectExpr("*", "'inserted' AS change_type")
    upserts, n_upserts = upsert_result
    changed_keys = upserts.filter(
        "NOT stored_version.updated_at <=> updated_at"
    ).selectExpr(*table.key, "stored_version IS NULL AS is_new")
    flagged = table.read().join(
        broadcast_if_small(changed_keys, n_upserts), table.key, "left"
    )
    return flagged.selectExpr(
        "* EXCEPT (is_new)",
        "decode(is_new, true, 'inserted', false, 'updated', 'kept') AS change_type",
    )


def refresh_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = cohort.DEFAULT_N,
    window: timedelta = cohort.DEFAULT_WINDOW,
) -> DataFrame:
    """Upsert a crawl into the `log` table and update the `dataset` table to match a full rebuild from it.

    The first run creates both tables. All authors are recomputed, because the advancing horizon can also affect
    those without new rows; only changed rows are written. Returns every author with their `change_type`.
    """
    log_table = KeyedTable(spark, f"{output}/log", PULL_REQUEST_KEY)
    required_columns = dict.fromkeys([*PULL_REQUESTS.columns, *PULL_REQUEST_VERSION])
    _upsert_crawl(spark.read.parquet(source).select(*required_columns), log_table)
    rebuilt = cohort.retention_dataset(
        ActivityLog(log_table.read(), PULL_REQUESTS), n, window
    )

    table = KeyedTable(spark, f"{output}/dataset", [CONTRIBUTOR])
    if table.latest() is None:
        table.replace(rebuilt)
        return table.read().selectExpr("*", "'inserted' AS change_type")
    is_changed = "change_type != 'kept'"
    # Each task sorts its events several times, so coalesced partitions need far more memory than their size suggests.
    with tuned(spark, NO_COALESCE_CONF):
        changes, n_changed = checkpoint_and_count(
            versions.diff_snapshots(table.read(), rebuilt, table.key), is_changed
        )
    table.merge(
        upserts=changes.filter("change_type IN ('inserted', 'updated')").drop(
            "change_type"
        ),
        deletes=changes.filter("change_type = 'deleted'"),
        keys=changes.filter(is_changed).select(*table.key),
        n_keys=n_changed,
    )
    return changes


def _upsert_crawl(crawl: DataFrame, table: KeyedTable) -> tuple[DataFrame, int] | None:
    """Upsert the latest record per key. Returns the upserted rows and their count, or None if the table is new."""
    require_columns(crawl, [*table.key, *PULL_REQUEST_VERSION], "The crawl")
    table.check_schema(crawl)
    batch = versions.get_latest_records(crawl, table.key, PULL_REQUEST_VERSION)
    if table.latest() is None:
        table.replace(batch, shuffled_by_key=True)
        return None
    batch, n_keys = checkpoint_and_count(batch)
    keys = batch.select(*table.key)
    existing = table.read_near(keys, n_keys).join(
        broadcast_if_small(keys, n_keys), table.key, "left_semi"
    )
    upserts, n_upserts = checkpoint_and_count(
        versions.drop_stale_records(batch, existing, table.key, PULL_REQUEST_VERSION)
    )
    table.merge(upserts.drop("stored_version"), n_keys=n_upserts)
    return upserts, n_upserts
