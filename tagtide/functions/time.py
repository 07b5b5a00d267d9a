"""Event-time helpers on epoch-millisecond longs.

All arithmetic stays on longs, so results never depend on the session time
zone: windows are UTC, half-open and aligned to epoch 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last millisecond of 9999-12-31 UTC; later values do not fit a date.
MAX_EVENT_MS = 253_402_300_799_999
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timed(ts: str | Column) -> Column:
    """True when the epoch-ms value is usable as an event time (years 1970-9999)."""
    ts = _col(ts)
    return ts.isNotNull() & ts.between(F.lit(0), F.lit(MAX_EVENT_MS))


def window_start(ts: str | Column, duration_ms: int) -> Column:
    """Start of the tumbling window holding ``ts``."""
    ts = _col(ts)
    return ts - F.pmod(ts, F.lit(duration_ms))


def utc_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-ms value."""
    ms = _col(ms)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))


def utc_hour(ms: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch-ms value."""
    return (F.pmod(_col(ms), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def archive_dt(ts: str | Column) -> Column:
    """The archive's ``dt`` partition value: the UTC date of a timed value, else null."""
    ts = _col(ts)
    return F.when(is_timed(ts), utc_date(ts))
