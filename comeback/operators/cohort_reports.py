"""Reports on cohort size and class balance by N, outcome window, cutoff month and gap between early events."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from comeback.functions.columns import parse_expressions
from comeback.functions.times import MICROS_PER_DAY, utc_date
from comeback.operators import cohort
from comeback.operators.activity import ActivityLog
from comeback.operators.distributions import compute_histogram
from comeback.workspace import checkpoint

CANDIDATE_WINDOW_DAYS = (30, 90, 180, 365)

_POSITIVE_SHARE = "try_divide(n_positive, n_positive + n_negative) AS positive_share"


def build_cohort_funnel(
    log: ActivityLog,
    ns: Sequence[int] = cohort.CANDIDATE_NS,
    window: timedelta = cohort.DEFAULT_WINDOW,
) -> DataFrame:
    """For each `n`, count the entities excluded for too few events or censoring, and those left in each class."""
    # Every entity is eligible at n = 1, so that cohort gives the total entity count in the same pass.
    aggregate_structs = (
        f"""struct({n} AS n, count_if(n = 1) AS n_entities, count_if(n = 1) - count_if(n = {n}) AS n_too_few,
            count_if(n = {n} AND is_censored) AS n_censored, {_class_counts_sql(f"n = {n}")})"""
        for n in ns
    )
    counts_df = _aggregate_to_rows(
        cohort.outcomes(log, [1, *ns], window), aggregate_structs
    )
    ignored_rows_sql = f"{log.extent.n_ignored_rows}L AS n_ignored_rows"
    return counts_df.selectExpr("n", ignored_rows_sql, "* EXCEPT (n)", _POSITIVE_SHARE)


def window_sensitivity(
    log: ActivityLog,
    window_days: Sequence[int] = CANDIDATE_WINDOW_DAYS,
    n: int = cohort.DEFAULT_N,
) -> DataFrame:
    """For each window length, count the censored entities and compute the return rate of the rest."""
    window_lengths = sorted(set(window_days))
    features_df = cohort.compute_early_features(log, [n]).selectExpr(
        "*", f"explode(array({', '.join(map(str, window_lengths))})) AS days"
    )
    aggregate_structs = (
        f"""struct({days} AS window_days, count_if(days = {days} AND is_censored) AS n_censored,
            count_if(days = {days} AND is_censored AND has_returned) AS n_censored_returned,
            {_class_counts_sql(f"days = {days}")})"""
        for days in window_lengths
    )
    outcomes_df = cohort.add_outcome_columns(
        features_df, log.extent.horizon, f"days * {MICROS_PER_DAY}"
    )
    return _aggregate_to_rows(outcomes_df, aggregate_structs).selectExpr(
        "*", _POSITIVE_SHARE
    )


def retention_by_cutoff_month(labelled_df: DataFrame) -> DataFrame:
    """Compute the return rate by category and UTC month of the cutoff."""
    month_sql = f"left(string({utc_date('cutoff_micros')}), 7) AS cutoff_month"
    return labelled_df.groupBy(*parse_expressions(month_sql, "category")).agg(
        *parse_expressions(
            "count(*) AS n_entities",
            "sum(label) AS n_positive",
            "avg(label) AS positive_share",
        )
    )


def retention_by_gap_bin(labelled_df: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute the return rate in equal-width bins of ln(1 + mean gap). An empty cohort yields no bins."""
    gaps_df = labelled_df.groupBy(
        *parse_expressions("log1p(avg_days_between) AS log_gap")
    ).agg(*parse_expressions("count(*) AS n_entities", "sum(label) AS n_positive"))
    bins_df = compute_histogram(
        checkpoint(gaps_df),
        "log_gap",
        n_bins,
        {"n_entities": "n_entities", "n_positive": "n_positive"},
    )
    return bins_df.filter("lower_edge IS NOT NULL").selectExpr(
        "*", "try_divide(n_positive, n_entities) AS positive_share"
    )


def _class_counts_sql(condition: str) -> str:
    return f"count_if({condition} AND label = 1) AS n_positive, count_if({condition} AND label = 0) AS n_negative"


def _aggregate_to_rows(df: DataFrame, aggregate_structs: Iterable[str]) -> DataFrame:
    """Return one row per struct, using a global aggregation so that rows with zero counts still appear."""
    return df.selectExpr(f"array({', '.join(aggregate_structs)}) AS rows").selectExpr(
        "inline(rows)"
    )
