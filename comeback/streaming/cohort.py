"""Incrementally update contributor features, labels and scores from a stream of pull requests.

The state holds each author's leading events, only a few rows regardless of activity. It is stored in a table
because state store operators would shuffle all new rows for a hot key, such as a bot, to one task. Here, excess
rows are filtered map-side first, as in the batch job. A late row simply displaces one of the leading events.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.domains import CONTRIBUTOR, PULL_REQUESTS
from comeback.errors import ComebackError
from comeback.functions.times import MICROS_PER_DAY, duration_micros
from comeback.ml import scoring
from comeback.ml.encoding import preprocess
from comeback.ml.trees import read_ensembles
from comeback.operators import cohort
from comeback.operators.activity import ActivityLog
from comeback.operators.skew import filter_by_keys
from comeback.sources.keyed_table import KeyedTable
from comeback.sources.tables import read_stream
from comeback.streaming.running import run, skip_committed_batches
from comeback.workspace import checkpoint

_SUMMARY_COLUMNS = ("entity", *cohort.FEATURES, "cutoff_micros", "next_micros")
_PERIOD_MICROS = 7 * MICROS_PER_DAY

# Called with the summaries of authors whose leading events changed, the horizon and the batch ID.
Publisher = Callable[[DataFrame, int | None, int], None]


def maintain_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = cohort.DEFAULT_N,
    window: timedelta = cohort.DEFAULT_WINDOW,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each eligible author's features and label in the `dataset` table.

    The label is null until the stream's latest timestamp reaches the end of the author's window. It is then set
    whether or not the author has new rows. To avoid a full scan, the `waiting` table indexes unlabelled authors
    by the week in which their window ends.
    """
    table = KeyedTable(spark, f"{output}/dataset", [CONTRIBUTOR])
    week_sql = f"(cutoff_micros + {duration_micros(window)}) div {_PERIOD_MICROS}"
    pending = KeyedTable(
        spark, f"{output}/waiting", [CONTRIBUTOR, "cutoff_micros"], bucket=week_sql
    )

    def publish(summaries: DataFrame, horizon: int | None, batch_id: int) -> None:
        changed = PULL_REQUESTS.rename(summaries.select(*_SUMMARY_COLUMNS))
        updates, due_keys = changed, None
        if due_weeks := [
            bucket
            for bucket in _list_buckets(pending)
            if int(bucket) <= int(horizon / _PERIOD_MICROS)
        ]:
            due_keys = pending.read(due_weeks).filter(
                f"cutoff_micros + {duration_micros(window)} <= {horizon}"
            )
            due_rows = filter_by_keys(
                table.read_near(due_keys),
                due_keys.select(CONTRIBUTOR).distinct(),
                CONTRIBUTOR,
            )
            updates = changed.unionByName(
                due_rows.drop("label").join(changed, CONTRIBUTOR, "left_anti")
            )
        updates = checkpoint(
            cohort.add_outcome_columns(updates, horizon, window).select(
                *changed.columns, "label"
            )
        )
        if not table.has_version(batch_id):
            table.merge(updates, version=batch_id)
        pending.merge(
            updates.filter("label IS NULL").select(*pending.key), due_keys, batch_id
        )

    _track_leading_events(
        read_stream(spark, source, files_per_batch), output, n, pending, publish, follow
    )
    return table.read().drop("cutoff_micros", "next_micros")


def maintain_scores(
    spark: SparkSession,
    source: str,
    trees: str,
    output: str,
    n: int = cohort.DEFAULT_N,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the `scores` table with one score per saved model and author with at least `n` pull requests.

    An author is scored when their `n`th pull request arrives, and rescored if a late row changes their first `n`.
    """
    models = read_ensembles(spark.read.parquet(trees))
    table = KeyedTable(spark, f"{output}/scores", ["model_name", CONTRIBUTOR])

    def publish(summaries: DataFrame, _horizon: int | None, batch_id: int) -> None:
        features = preprocess(
            PULL_REQUESTS.rename(summaries.filter("has_new_features"))
        )
        scores = scoring.score(features, models).selectExpr(
            *table.key,
            "timestamp_micros(cutoff_micros) AS cutoff_date",
            "probability",
            "prediction",
        )
        table.merge(checkpoint(scores), version=batch_id)

    _track_leading_events(
        read_stream(spark, source, files_per_batch), output, n, table, publish, follow
    )
    return table.read()


def _list_buckets(table: KeyedTable) -> list[str]:
    commit = table.latest()
    return list(commit.folders) if commit else []


def _track_leading_events(
    stream: DataFrame,
    output: str,
    n: int,
    sink_table: KeyedTable,
    publish: Publisher,
    follow: bool,
) -> None:
    state = KeyedTable(stream.sparkSession, f"{output}/leading_events", ["entity"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log = ActivityLog(batch, PULL_REQUESTS)
        last_commit = state.latest()
        events = log.events.selectExpr("*", "true AS is_new")
        horizons = [log.extent.horizon]
        if last_commit:
            if last_commit.notes["n"] != n:
                raise ComebackError(
                    f"The state under {output} was kept for n = {last_commit.notes['n']}"
                )
            authors = checkpoint(log.events.select("entity").distinct())
            previous_state = filter_by_keys(state.read_near(authors), authors, "entity")
            events = events.unionByName(
                previous_state.selectExpr("entity", "inline(events)", "false AS is_new")
            )
            horizons.append(last_commit.notes["horizon"])
        horizon = max(
            (micros for micros in horizons if micros is not None), default=None
        )

        changed_sql = "max(is_new) OVER (PARTITION BY entity) AS changed"
        flagged = cohort.leading_events(events, n, log.overview.in_burst).selectExpr(
            "*", changed_sql
        )
        leading = checkpoint(flagged.filter("changed"))
        # Commit the state last, so that a replay after a crash between commits detects the same changes.
        if not sink_table.has_version(batch_id):
            publish(
                cohort.summarise_entities(
                    leading, [n], {"has_new_features": "bool_or(is_new)"}
                ),
                horizon,
                batch_id,
            )
        events_agg = F.expr(
            "collect_list(struct(micros, tie_break, success, category)) AS events"
        )
        state.merge(
            leading.groupBy("entity").agg(events_agg),
            version=batch_id,
            notes={"n": n, "horizon": horizon},
        )

    run(
        stream.select(*PULL_REQUESTS.columns).writeStream.foreachBatch(
            skip_committed_batches(state, process_batch)
        ),
        output,
        follow,
    )
