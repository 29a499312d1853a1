"""Time arithmetic in epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from comeback.errors import SchemaError

MICROS_PER_DAY = 86_400_000_000

# Timestamp format of crawled records, e.g. 2020-01-31T23:59:59Z. The year must be 0001 or later.
UTC_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(column: str, data_type: str) -> str:
    """Convert a timestamp or date to epoch microseconds. Values without a time zone are treated as UTC."""
    if data_type == "timestamp":
        return f"unix_micros({column})"
    if data_type == "timestamp_ntz":
        return f"bigint(CAST({column} - {_EPOCH} AS decimal(18, 6)) * 1000000)"
    if data_type == "date":
        return f"(unix_date({column}) * {MICROS_PER_DAY})"
    raise SchemaError(f"{column} must be a timestamp or a date, not {data_type}")


def whole_days_between(start_micros: str, end_micros: str) -> str:
    """Count the full 24-hour periods from a start time to a later end time. For example, 23:00 to 01:00 is 0."""
    return f"(({end_micros} - {start_micros}) div {MICROS_PER_DAY})"


def utc_date(micros: str) -> str:
    """Convert epoch microseconds to a UTC calendar date."""
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"


def parse_utc_time(column: str) -> str:
    """Parse a UTC timestamp string, returning null if it has a different format or is not a valid time."""
    return f"if({column} RLIKE r'{UTC_TIME_PATTERN}', try_cast({column} AS timestamp), NULL)"
