"""Date and time arithmetic on exchange wall-clock timestamps.

``date_trunc`` and ``unix_timestamp`` convert a ``timestamp_ntz`` through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    isnotnull,
    lit,
    minute,
    trunc,
    when,
    window,
)

EPOCH = dt.datetime(1970, 1, 1)


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive datetime, or for midnight on a date."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def floor_time(ts: Column | str, duration: str) -> Column:
    """Round ``ts`` down to a multiple of ``duration``, such as ``"15 minutes"``.

    Uses Spark's tumbling window, so a projection can contain only one such expression, and rows
    with a null timestamp are dropped.
    """
    return window(ts, duration).start


def truncate_to_second(ts: str = "ts") -> Column:
    """Truncate ``ts`` to whole seconds without dropping rows that have a null timestamp."""
    truncated = floor_time(coalesce(ts, timestamp_ntz_literal(EPOCH)), "1 second")
    return when(isnotnull(ts), truncated)


def trade_date(ts: str = "ts") -> Column:
    """Return the calendar date of ``ts``."""
    return col(ts).cast("date")


def week_start(ts: str = "ts") -> Column:
    """Return the Monday on or before a timestamp or date."""
    return trunc(trade_date(ts), "week")


def minute_of_day(ts: Column | str = "ts") -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + minute(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("long")


def to_epoch_seconds(ts: str) -> Column:
    """Convert ``ts`` to whole wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_ntz_literal(EPOCH), col(ts))


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; the inverse of ``to_epoch_seconds``."""
    return timestamp_ntz_literal(EPOCH) + col(seconds).cast("interval second")
