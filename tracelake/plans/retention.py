"""Age-based expiry of the stores and rollup tables (time to live).

A row expires when its time plus its table's time to live is at or before
``now``; each table runs on its own clock. Whole partitions past their TTL
are dropped without reading them; the one partition straddling the cut is
rewritten with only its live rows; younger partitions are not touched. Rollup
tables are expired on their own rows and are never rebuilt from raw rows,
so a rollup bucket outlives the raw points it summarises. Running twice with
the same ``now`` changes nothing.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.timeutil import to_utc, ts_lit
from tracelake.plans.store import OwnedStore

# Table -> time to live: raw stores and the trace index 30 days, the
# five-minute rollup 90 days, hourly tables one calendar year.
DEFAULT_TTLS = {
    "spans": "30 days", "log_records": "30 days", "metric_points": "30 days",
    "trace_index": "30 days", "metrics_5m": "90 days", "metrics_1h": "1 year",
    "log_errors_1h": "1 year", "span_stats_1h": "1 year", "span_sketches_1h": "1 year",
    "service_dependencies_1h": "1 year",
}


def expiry(time: dt.datetime, ttl: str) -> dt.datetime:
    """When a row of this time expires; a year after 29 February is 28 February."""
    amount, unit = ttl.split()
    if unit.startswith("year"):
        year = time.year + int(amount)
        return time.replace(year=year, day=min(time.day, calendar.monthrange(year, time.month)[1]))
    if unit.startswith("day"):
        return time + dt.timedelta(days=int(amount))
    raise ValueError(f"unsupported time to live: {ttl}")


def _partition_end(value: str, granularity: str) -> dt.datetime:
    start = dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
    if granularity == "day":
        return start + dt.timedelta(days=1)
    year, month = (start.year + 1, 1) if start.month == 12 else (start.year, start.month + 1)
    return start.replace(year=year, month=month)


def apply_retention(store: OwnedStore, now, ttl: str, files: int = 4) -> dict:
    """Expire one store in place; returns what was dropped and rewritten."""
    now = to_utc(now)
    dropped, rewritten = [], []
    for value in sorted(store.written):
        start = dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)
        end = _partition_end(value, store.granularity)
        if expiry(end - dt.timedelta(microseconds=1), ttl) <= now:
            store.drop_partition(value)
            dropped.append(value)
        elif expiry(start, ttl) <= now:
            part = store.read_partition(value)
            expired = F.col(store.time_col) + F.expr(f"INTERVAL {ttl}") <= ts_lit(now)
            if not part.where(expired).isEmpty():
                store.replace_partition(value, part.where(~expired), files)
                rewritten.append(value)
    return {"dropped": dropped, "rewritten": rewritten}


def apply_retention_all(stores: dict[str, OwnedStore], now,
                        ttls: dict[str, str] | None = None) -> dict:
    """Expire every store and rollup table on its own time to live."""
    ttls = {**DEFAULT_TTLS, **(ttls or {})}
    return {name: apply_retention(store, now, ttls[name]) for name, store in stores.items()}


def preview_retention(rows: DataFrame, table: str, time_col: str, granularity: str, now, ttl: str) -> DataFrame:
    """Partitions of a table that :func:`apply_retention` would drop or rewrite
    at ``now``, with their rows and those that would go. Changes nothing."""
    gone = F.col(time_col) + F.expr(f"INTERVAL {ttl}") <= ts_lit(now)
    name = F.date_format(time_col, {"day": "yyyyMMdd", "month": "yyyyMM"}[granularity])
    return (rows.groupBy(F.lit(table).alias("table_name"), name.alias("partition"))
            .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(gone).alias("expired_rows"))
            .where("expired_rows > 0")
            .withColumn("action", F.when(F.col("expired_rows") == F.col("total_rows"), "drop").otherwise("rewrite")))
