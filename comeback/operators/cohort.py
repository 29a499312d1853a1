"""Features from each entity's first N events, and labels for whether the entity returned afterwards.

The *cutoff* is the time of an entity's Nth event, and its *outcome window* runs from the cutoff (exclusive)
to a fixed duration later (inclusive). An entity is *censored* if its window ends after the log's horizon,
even if it has already returned; keeping only the early returners would bias the label.

Features and labels depend only on the first N events and the first event after the cutoff. Map tasks drop
the rest before the single shuffle, so even a heavily skewed entity costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from comeback.errors import ComebackError
from comeback.functions.columns import parse_expressions
from comeback.functions.times import duration_micros, whole_days_between
from comeback.operators.activity import ActivityLog
from comeback.operators.ordering import add_row_number
from comeback.operators.skew import join_with_hot_keys
from comeback.workspace import checkpoint

DEFAULT_N = 3
CANDIDATE_NS = (2, 3, 4, 5, 10)
DEFAULT_WINDOW = timedelta(days=180)

FEATURES = ("frac_success", "category", "avg_days_between", "days_to_reach_nth")
DATASET_COLUMNS = ("entity", "n_observed", *FEATURES, "label")

_EVENT_ORDER_WINDOW = "PARTITION BY entity ORDER BY micros, tie_break"
_RANK_ORDER_WINDOW = "PARTITION BY entity ORDER BY rank"


def leading_events(
    events_df: DataFrame, n: int, burst_predicate: str | None = None
) -> DataFrame:
    """Select the events needed to compute each entity's features and label for any N up to `n`.

    Keeps the entity's first `n` events and the first event at each of its first `n + 1` distinct timestamps,
    and adds `rank` and `previous_micros`. Applying this to parts of a log and then to the union of the results
    equals applying it to the whole log, so a stream needs no other state. `burst_predicate` comes from
    `ActivityLog.overview.in_burst`.
    """
    if n < 1:
        raise ComebackError("At least one event must be observed")
    early_events_df = (
        _limit_burst_events(events_df, n, burst_predicate)
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY entity ORDER BY micros) AS _instant"
        )
        .filter(f"_instant <= {n + 1}")
    )
    return early_events_df.selectExpr(
        "* EXCEPT (_instant)",
        f"row_number() OVER ({_EVENT_ORDER_WINDOW}) AS rank",
        f"lag(micros) OVER ({_EVENT_ORDER_WINDOW}) AS previous_micros",
    ).filter(f"rank <= {n} OR micros > previous_micros")


def _limit_burst_events(
    events_df: DataFrame, n: int, burst_predicate: str | None
) -> DataFrame:
    """Keep the first `n` events of each same-timestamp burst, which a limit on distinct timestamps cannot cap."""
    if burst_predicate is None:
        return events_df
    row_number_sql = (
        "row_number() OVER (PARTITION BY entity, micros ORDER BY tie_break) AS _place"
    )
    capped_df = (
        events_df.filter(burst_predicate)
        .selectExpr("*", row_number_sql)
        .filter(f"_place <= {n}")
        .drop("_place")
    )
    return events_df.filter(f"NOT {burst_predicate}").unionByName(capped_df)


def summarise_entities(
    leading_events_df: DataFrame,
    ns: Sequence[int],
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate leading events into one row per `n` and entity with at least `n` events.

    The result has the features plus `first_micros`, `cutoff_micros` and `next_micros`, the first event time
    after the cutoff. `extra` maps additional column names to SQL aggregate calls over the observed events,
    such as `max(size)`.
    """
    running_aggs = {
        "frac_success": "avg(int(success))",
        "category": "last(category, true)",
        "avg_days_between": f"avg({whole_days_between('previous_micros', 'micros')})",
        "first_micros": "min(micros)",
        **(extra or {}),
    }
    # The Nth event's running aggregates are the features for that N.
    running_df = leading_events_df.selectExpr(
        "entity",
        "rank AS n",
        "bigint(rank) AS n_observed",
        *(
            f"{expr} OVER ({_RANK_ORDER_WINDOW} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, expr in running_aggs.items()
        ),
        "micros AS cutoff_micros",
        f"lead(if(micros > previous_micros, micros, NULL)) IGNORE NULLS OVER ({_RANK_ORDER_WINDOW}) AS next_micros",
    )
    return running_df.filter(f"n IN ({', '.join(map(str, ns))})").selectExpr(
        "*",
        f"{whole_days_between('first_micros', 'cutoff_micros')} AS days_to_reach_nth",
    )


def compute_early_features(
    log: ActivityLog,
    ns: Sequence[int] = (DEFAULT_N,),
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute features for all eligible entities, regardless of censoring, in one pass for all `ns`."""
    return summarise_entities(
        leading_events(log.events, max(ns), log.overview.in_burst), ns, extra
    )


def add_outcome_columns(
    features_df: DataFrame, horizon: int | None, window: timedelta | str
) -> DataFrame:
    """Add `end_micros`, `is_censored`, `has_returned` and `label`, which is null for censored entities.

    `window` is a duration, or a SQL expression for each row's window length in microseconds.
    """
    window_micros = duration_micros(window) if isinstance(window, timedelta) else window
    return features_df.selectExpr(
        "*", f"cutoff_micros + {window_micros} AS end_micros"
    ).selectExpr(
        "*",
        f"{'true' if horizon is None else f'end_micros > {horizon}'} AS is_censored",
        "coalesce(next_micros <= end_micros, false) AS has_returned",
        "if(is_censored, NULL, int(has_returned)) AS label",
    )


def outcomes(
    log: ActivityLog,
    ns: Sequence[int] = (DEFAULT_N,),
    window: timedelta = DEFAULT_WINDOW,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute features and outcomes for all eligible entities, including censored ones."""
    return add_outcome_columns(
        compute_early_features(log, ns, extra), log.extent.horizon, window
    )


def filter_uncensored(cohort_df: DataFrame) -> DataFrame:
    """Keep the entities whose outcome window was fully observed."""
    return cohort_df.filter("NOT is_censored")


def retention_dataset(
    log: ActivityLog, n: int = DEFAULT_N, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Build the training table: one labelled feature row per uncensored entity, with domain-specific column names."""
    return log.roles.rename(
        filter_uncensored(outcomes(log, [n], window)).select(*DATASET_COLUMNS)
    )


def compute_point_in_time_outcomes(
    log: ActivityLog,
    success_time_column: str,
    n: int = DEFAULT_N,
    window: timedelta = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute `outcomes`, counting only successes that occurred at or before the cutoff.

    `success_time_column` is a timestamp column listed in `ColumnRoles.keeps`. `n_late_successes` counts the
    successes after the cutoff, which the default features leak from the outcome window.
    """
    cohort_df = outcomes(
        log,
        [n],
        window,
        {"_successes": f"collect_list(unix_micros({success_time_column}))"},
    )
    return cohort_df.selectExpr(
        "* EXCEPT (frac_success, _successes)",
        "size(filter(_successes, micros -> micros <= cutoff_micros)) / n AS frac_success",
        "bigint(size(filter(_successes, micros -> micros > cutoff_micros))) AS n_late_successes",
    )


def get_events_with_outcome_window(
    log: ActivityLog, n: int = DEFAULT_N, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Return all events of uncensored entities with their entity's outcome window and an `is_return` flag.

    `n_at_cutoff` is the number of the entity's observed events at the cutoff timestamp.
    """
    windows_df = filter_uncensored(
        outcomes(log, [n], window, {"_times": "collect_list(micros)"})
    ).selectExpr(
        "entity",
        "cutoff_micros",
        "end_micros",
        "size(filter(_times, time -> time = cutoff_micros)) AS n_at_cutoff",
    )
    joined_df = join_with_hot_keys(
        log.events, checkpoint(windows_df), "entity", log.overview.is_hot
    )
    return joined_df.selectExpr(
        "*", "micros > cutoff_micros AND micros <= end_micros AS is_return"
    )


def get_future_events(
    log: ActivityLog, n: int = DEFAULT_N, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Return the rows of `get_events_with_outcome_window` that follow each entity's first `n` events.

    Subsequent events that share the cutoff timestamp are included, but do not count as returns.
    """
    from_cutoff_df = checkpoint(
        get_events_with_outcome_window(log, n, window).filter("micros >= cutoff_micros")
    )
    at_cutoff_df = add_row_number(
        from_cutoff_df.filter("micros = cutoff_micros"), ["tie_break"], by=["entity"]
    )
    return from_cutoff_df.filter("micros > cutoff_micros").union(
        at_cutoff_df.filter("position > n_at_cutoff").drop("position")
    )


def count_returns(
    log: ActivityLog, n: int = DEFAULT_N, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Compute `label`, `n_returns` and `first_return_at` for each uncensored entity."""
    return (
        get_events_with_outcome_window(log, n, window)
        .groupBy("entity")
        .agg(
            *parse_expressions(
                "int(bool_or(is_return)) AS label",
                "count_if(is_return) AS n_returns",
                "timestamp_micros(min(micros) FILTER (WHERE is_return)) AS first_return_at",
            )
        )
    )
