"""Date and time arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    make_dt_interval,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
)

from assaylake.functions.columns import ColumnOrName, as_column, built_once, literal

GRAINS = ("day", "week", "month", "quarter", "year")

_EPOCH = dt.datetime(1970, 1, 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end`, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def period_start(time_col: ColumnOrName, grain: str) -> Column:
    """Truncate `time_col` to the first date of its day, week (starting Monday), month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"unknown calendar grain {grain!r}; choose from {GRAINS}")
    return to_date(time_col) if grain == "day" else trunc(to_date(time_col), grain)


def month_label(time_col: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return substring(to_date(time_col).cast("string"), 1, 7)


def utc_ntz_to_timestamp(utc_ntz: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the type that watermarks require."""
    return timestamp_seconds(seconds_between(literal(_EPOCH), utc_ntz))


def timestamp_to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp` to UTC `timestamp_ntz`. Inverse of `utc_ntz_to_timestamp`."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), literal(_EPOCH))


@built_once
def utc_now() -> Column:
    """Return the start time of the current query or micro-batch as a UTC `timestamp_ntz`."""
    return timestamp_to_utc_ntz(current_timestamp())
