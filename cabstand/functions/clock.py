"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that is independent of the session time zone.

``date_trunc``, ``timestampdiff``, ``unix_timestamp`` and ``date_format`` interpret a ``timestamp_ntz`` in
the session time zone, which shifts trips around daylight-saving transitions. These functions do not.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    floor,
    make_dt_interval,
    month,
    trunc,
    year,
)

from cabstand.functions import ColumnOrName, as_column
from cabstand.periods import TimeWindow
from cabstand.sqltext import date_literal, quote_name

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``F.lit`` would create a time-zone-aware timestamp."""
    return expr(f"TIMESTAMP_NTZ'{timestamp.isoformat(' ')}'")


def in_time_window(timestamp: ColumnOrName, window: TimeWindow) -> Column:
    """Check whether a timestamp, or a date at midnight, is in the window. Pushed down to Parquet as a range filter."""
    column = as_column(timestamp)
    return (column >= timestamp_ntz_lit(window.start)) & (
        column < timestamp_ntz_lit(window.end)
    )


def on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp or date column falls on one of the given days."""
    date_literals = ", ".join(map(date_literal, sorted(days)))
    return expr(
        f"CAST({quote_name(column)} AS date) IN ({date_literals})" if days else "false"
    )


def dates_in_window(window: TimeWindow) -> Column:
    """Return an array of the dates that overlap the window."""
    return expr(
        f"sequence({date_literal(window.first_day)}, {date_literal(window.last_day)})"
    )


def to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_day(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential calendar month index for computing differences between months."""
    return year(timestamp) * 12 + month(timestamp)


def period_label(timestamp: ColumnOrName, pattern: str = "yyyy-MM") -> Column:
    """Format the date part as a label for load periods and partitions."""
    return date_format(to_day(timestamp), pattern)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(timestamp_ntz_lit(_EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return timestamp_ntz_lit(_EPOCH) + make_dt_interval(secs=as_column(seconds))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed: 10:00:50 to 10:01:10 is 1, and 10:00:01 to 10:00:59 is 0."""
    return floor(epoch_seconds(end) / 60) - floor(epoch_seconds(start) / 60)
