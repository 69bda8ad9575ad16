"""Settlement periods and run-relative time bounds, all in UTC wall-clock time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 2, 30, 0)
LOOKBACK = dt.timedelta(days=7)


def parse_as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    """A run time as a naive UTC datetime; offsets are converted, and none means UTC.

    Without a value it is the documented run time; see :func:`utc_now` for the clock.
    """
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return as_of.astimezone(dt.timezone.utc).replace(tzinfo=None) if as_of.tzinfo else as_of


def utc_now() -> dt.datetime:
    """The current time, for runs on the clock."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def settlement_year(ts: Column) -> Column:
    """Settlement follows the order time, never the delivery time."""
    return F.year(ts)


def settlement_month(ts: Column) -> Column:
    return F.month(ts)


def previous_month(as_of: dt.datetime) -> tuple[int, int]:
    """The calendar month before ``as_of``'s month: a July run settles June."""
    first = as_of.replace(day=1)
    prev = first - dt.timedelta(days=1)
    return prev.year, prev.month


def retention_cutoff(as_of: dt.datetime) -> dt.datetime:
    """Midnight of the day before ``as_of``; rows loaded at or before it expire."""
    return dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time())


def lookback_bound(as_of: dt.datetime, lookback: dt.timedelta = LOOKBACK) -> dt.datetime:
    return as_of - lookback


def lookback_text(as_of: dt.datetime, lookback: dt.timedelta = LOOKBACK) -> str:
    """The bound as the API's ``from`` parameter: whole seconds, fraction dropped."""
    return lookback_bound(as_of, lookback).strftime("%Y-%m-%d %H:%M:%S")


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` of two zone-free timestamps in microseconds, whatever the session's zone."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def to_minute(ts: Column) -> Column:
    """A zone-free timestamp without its seconds."""
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts))


def exact_text(ts: Column) -> Column:
    """A zone-free timestamp as text with all six fraction digits."""
    text = ts.cast("string")
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def duration_minutes(start: Column, end: Column) -> Column:
    """``end - start`` in fractional minutes, negative when ``end`` is earlier."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)
