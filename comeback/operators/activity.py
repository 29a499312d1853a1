"""Activity logs: tables with one row per event of an entity, such as a pull request or an order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import quoted, require_columns
from comeback.functions.times import epoch_micros, whole_days_between
from comeback.operators.ordering import (
    max_before,
    nulls_last,
    sum_before,
    sum_overall,
    add_row_number,
    add_window_aggregates,
)
from comeback.operators.skew import census


@dataclass(frozen=True)
class ColumnRoles:
    """Mapping of source columns to their roles in an activity log.

    Attributes:
        entity: The column that identifies who performed the event.
        time: The event time column, as a timestamp or date.
        tie_breaks: SQL expressions that order an entity's events with the same timestamp, nulls first.
        success: A SQL predicate for successful events; null counts as false.
        category: A string column whose latest non-null value describes the entity.
        reads: Other columns referenced by the SQL expressions, listed so that missing ones fail early.
        keeps: Passthrough columns for extra features.
        names: Mapping from generic output column names to domain-specific ones.
    """

    entity: str
    time: str
    tie_breaks: tuple[str, ...]
    success: str
    category: str
    reads: tuple[str, ...] = ()
    keeps: tuple[str, ...] = ()
    names: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The required input columns."""
        return list(
            dict.fromkeys(
                [self.entity, self.time, self.category, *self.reads, *self.keeps]
            )
        )

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename the output columns of a cohort operator to their domain-specific names."""
        return df.withColumnsRenamed({"entity": self.entity, **self.names})


@dataclass(frozen=True)
class LogExtent:
    """A log's row counts and `horizon`: its latest event time in microseconds, or None if there is none."""

    horizon: int | None
    n_rows: int
    n_ignored_rows: int


@dataclass(frozen=True)
class LogStats:
    """A log's extent and its skew predicates from `build_hot_key_predicate`.

    `is_hot` matches hot entities. `in_burst` matches bursts: many events with the same entity and timestamp.
    """

    extent: LogExtent
    is_hot: str | None
    in_burst: str | None


class ActivityLog:
    """An activity log mapped to a standard schema using its `ColumnRoles`.

    `events` has the columns `entity`, `micros`, `tie_break`, `success` and `category`. Rows with a null
    entity or time are ignored, except that they can extend the horizon. Rows are not deduplicated.
    """

    def __init__(self, df: DataFrame, roles: ColumnRoles):
        require_columns(df, roles.columns, "The activity log")
        self.roles = roles
        tie_break_sql = ", ".join(
            f"{expr} AS t{index}" for index, expr in enumerate(roles.tie_breaks)
        )
        self._rows = df.selectExpr(
            f"{quoted(roles.entity)} AS entity",
            f"{epoch_micros(quoted(roles.time), dict(df.dtypes)[roles.time])} AS micros",
            f"struct({tie_break_sql}) AS tie_break",
            f"coalesce({roles.success}, false) AS success",
            f"{quoted(roles.category)} AS category",
            *map(quoted, roles.keeps),
        )
        self.events = self._rows.filter("entity IS NOT NULL AND micros IS NOT NULL")

    @cached_property
    def overview(self) -> LogStats:
        """The log's extent and skew predicates, computed in a single scan of the entity and time columns."""
        agg_exprs = ["max(micros)", "count(*)", "count(*) - count(entity, micros)"]
        totals, hot_key_predicates = census(
            self._rows, [["entity"], ["entity", "micros"]], agg_exprs
        )
        return LogStats(LogExtent(*totals or (None, 0, 0)), *hot_key_predicates)

    @property
    def extent(self) -> LogExtent:
        """The horizon and row counts."""
        return self.overview.extent

    def ranked(self) -> DataFrame:
        """Return every event with its 1-based `rank`, `days_since_previous` and its entity's `n_events`.

        Events are ranked in slices, so an entity's history can be of any length.
        """
        windowed_df = add_window_aggregates(
            self.events,
            order=["micros", "tie_break"],
            by=["entity"],
            n_before=sum_before("1"),
            previous_micros=max_before("micros"),
            n_events=sum_overall("1"),
        )
        return windowed_df.selectExpr(
            "* EXCEPT (n_before, previous_micros)",
            "n_before + 1 AS rank",
            f"{whole_days_between('previous_micros', 'micros')} AS days_since_previous",
        )

    def eligible_entities(self, n: int) -> DataFrame:
        """Return the entities with at least `n` events, along with their `n_events`."""
        return (
            self.events.groupBy("entity")
            .agg(F.expr("count(*) AS n_events"))
            .filter(f"n_events >= {n}")
        )

    def observed_and_future(self, n: int) -> DataFrame:
        """Return the events of entities with at least `n` events.

        `phase` is 'observed' for each entity's first `n` events and 'future' for the rest.
        """
        eligible_df = self.ranked().filter(f"n_events >= {n}")
        return eligible_df.selectExpr(
            "*", f"if(rank <= {n}, 'observed', 'future') AS phase"
        )


def history(df: DataFrame, key: str, order: Sequence[str], value=None) -> DataFrame:
    """Return the rows where `key` equals `value` (the minimum by default), with their `position` in `order`."""
    if value is None:
        value = df.selectExpr(f"min({quoted(key)})").first()[0]
    return add_row_number(df.filter(F.col(quoted(key)) == value), nulls_last(*order))
