"""Time helpers: strict parsing of log text and window bounds as literals.

Log times are wall-clock text ``yyyy-MM-dd HH:mm:ss`` with no zone, so they are parsed into
``timestamp_ntz`` directly from their digits. That keeps the result independent of the session
time zone (no daylight-saving gaps) and never raises under ANSI mode: anything that is not exactly
that layout, or is not a real calendar time, becomes NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_ts(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``; NULL when it does not fit.

    The layout is checked first (so ``2024-2-3 9:5:7`` or an ISO ``T`` separator are rejected);
    ``try_cast`` then rejects impossible dates such as February 30th without raising.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_TS_PATTERN), c.try_cast("timestamp_ntz"))


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal for a date (at 00:00) or a datetime."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = as_date(value).strftime("%Y-%m-%d 00:00:00")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def day_window(as_of, days: int = 1) -> tuple[dt.date, dt.date]:
    """``[as_of - days, as_of)`` as two dates."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def in_window(ts: Column | str, start, end) -> Column:
    """``start <= ts < end`` with both bounds as timestamp literals."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ntz(start)) & (c < ntz(end))


def in_text_window(column: str, start, end) -> Column:
    """``start <= column < end`` for ``yyyy-MM-dd HH:mm:ss`` text, whose order is the order of time.

    The bounds compare the stored column itself, so a Parquet scan can skip row groups by them. Text in other
    layouts may pass; ``parse_ts`` then rejects it.
    """
    text = lambda day: F.lit(f"{as_date(day)} 00:00:00")
    return (F.col(column) >= text(start)) & (F.col(column) < text(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def capped_seconds(duration: Column, cap: int) -> Column:
    """A duration at or above ``cap``, or NULL, counts as 0; negative durations count as they are."""
    return F.when(duration < F.lit(cap), duration).otherwise(F.lit(0)).cast("long")


def wall_clock_hour(col: Column | str) -> Column:
    """The wall-clock hour of a ``timestamp_ntz`` as ``timestamp_ntz``, without any time zone.

    ``date_trunc`` would go through the session zone, where daylight-saving gaps can reorder
    values; building the hour from its own fields keeps the result in the same order as the input.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wall_clock_minute(col: Column | str) -> Column:
    """The wall-clock minute of a ``timestamp_ntz``, as ``wall_clock_hour`` gives the hour."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))
