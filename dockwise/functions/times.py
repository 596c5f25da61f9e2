"""Time parsing and time arithmetic helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339: date, 'T', time, optional fraction, then Z or a numeric offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Instant the history queries treat as now, and the one the feed queries use.
HISTORY_AS_OF = "2026-03-31 00:00:00"
FEED_AS_OF = "2026-03-31 06:00:00"


def parse_rfc3339(text: Column) -> Column:
    """Timestamp of RFC 3339 text, or null when the text has any other form."""
    return F.when(text.rlike(RFC3339_PATTERN), text.try_cast("timestamp"))


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def interval(seconds: float) -> Column:
    """A day-time interval literal."""
    return F.lit(dt.timedelta(seconds=seconds))


def minus(ts: Column, seconds: float) -> Column:
    return ts - interval(seconds)


def plus(ts: Column, seconds: float) -> Column:
    return ts + interval(seconds)


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant (the session runs in UTC)."""
    return F.to_date(ts)
