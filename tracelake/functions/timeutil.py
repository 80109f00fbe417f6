"""Time parameters: instants, durations and literal bounds.

Bounds are computed on the driver and passed as timestamp literals, so the
predicates reach the Parquet scan (row-group min/max) and the ``date``
partition filter of the stores.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc

_UNITS = {
    "ns": 1e-9, "us": 1e-6, "ms": 1e-3, "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "minute": 60, "minutes": 60, "h": 3600, "hour": 3600,
    "hours": 3600, "d": 86400, "day": 86400, "days": 86400, "w": 604800, "week": 604800,
    "weeks": 604800,
}


def to_utc(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, ISO text or epoch seconds.

    Naive values are read as UTC.
    """
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, (int, float)):
        out = dt.datetime.fromtimestamp(value, UTC)
    elif isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        out = dt.datetime.fromisoformat(text)
    else:
        raise ValueError(f"not a time: {value!r}")
    if out.tzinfo is None:
        out = out.replace(tzinfo=UTC)
    return out.astimezone(UTC)


def to_duration(value) -> dt.timedelta:
    """A timedelta from a timedelta, seconds, or text such as '5m', '1 hour', '7 days'."""
    if isinstance(value, dt.timedelta):
        return value
    if isinstance(value, (int, float)):
        return dt.timedelta(seconds=value)
    if isinstance(value, str):
        total = 0.0
        parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-zA-Z]+)", value)
        if not parts or re.sub(r"(\d+(?:\.\d+)?)\s*([a-zA-Z]+)|\s", "", value):
            raise ValueError(f"not a duration: {value!r}")
        for amount, unit in parts:
            unit = unit.lower()
            if unit not in _UNITS:
                raise ValueError(f"unknown time unit in {value!r}")
            total += float(amount) * _UNITS[unit]
        return dt.timedelta(seconds=total)
    raise ValueError(f"not a duration: {value!r}")


def duration_micros(value) -> int:
    d = to_duration(value)
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    t = to_utc(value)
    return F.lit(t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00").cast("timestamp")


def time_filter(df: DataFrame, column: str, start=None, end=None,
                start_inclusive: bool = True, end_inclusive: bool = True) -> DataFrame:
    """Keep rows with ``column`` inside the bounds (None means unbounded).

    When the DataFrame carries the stores' ``date`` partition column, the
    matching date predicate is added so whole partitions are pruned.
    """
    cond = F.lit(True)
    if start is not None:
        lo = ts_lit(start)
        cond = cond & ((F.col(column) >= lo) if start_inclusive else (F.col(column) > lo))
    if end is not None:
        hi = ts_lit(end)
        cond = cond & ((F.col(column) <= hi) if end_inclusive else (F.col(column) < hi))
    out = df.where(cond)
    if "date" in df.columns:
        if start is not None:
            out = out.where(F.col("date") >= F.lit(to_utc(start).date()))
        if end is not None:
            out = out.where(F.col("date") <= F.lit(to_utc(end).date()))
    return out


def bucket_start(column: str | Column, width) -> Column:
    """Start of the epoch-aligned bucket of ``width`` holding the timestamp."""
    col = F.col(column) if isinstance(column, str) else column
    micros = duration_micros(width)
    if micros <= 0:
        raise ValueError("bucket width must be positive")
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))
