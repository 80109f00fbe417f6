"""Everything that happened in the traces hit by an incident, found through the trace index.

Spans are stored by day and a trace may run over several, so its spans would have to be
looked for in every day. The stored index has each trace's first and last time; only
the days in between are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.timeutil import time_filter


def trace_days(index: DataFrame, traces: DataFrame) -> list[dt.date]:
    """UTC days on which the ``traces`` (trace_id) have spans by the trace ``index``."""
    days = F.explode(F.sequence(F.to_date("min_timestamp"), F.to_date("max_timestamp")))
    return sorted(r.day for r in index.join(traces, "trace_id", "left_semi").select(days.alias("day")).distinct().collect())


def spans_of(spans: DataFrame, index: DataFrame, traces: DataFrame) -> DataFrame:
    """All stored rows of the given traces; ``spans`` has the partition column ``date``,
    and other days than those of the traces are not read."""
    return spans.where(F.col("date").isin(trace_days(index, traces))).join(traces, "trace_id", "left_semi")


def incident_timeline(spans: DataFrame, logs: DataFrame, index: DataFrame, start, end, service_name: str = "") -> DataFrame:
    """Spans (resent copies once) and logs, at any time, of the traces that have a failed
    span of ``service_name`` ('' for any) in [start, end]."""
    failed = time_filter(spans, "timestamp", start, end).where((F.col("status_code") == "error") & (F.col("trace_id") != ""))
    if service_name:
        failed = failed.where(F.col("service_name") == service_name)
    hit = failed.select("trace_id").distinct()
    found = spans_of(spans, index, hit).dropDuplicates(["trace_id", "span_id"]).select(
        "trace_id", F.col("start_time_ns").alias("time_ns"), F.lit("span").alias("kind"), "span_id", "service_name",
        F.col("span_name").alias("text"), F.col("status_code").alias("status"), "duration_ns")
    records = logs.join(hit, "trace_id", "left_semi").select(
        "trace_id", F.col("timestamp_ns").alias("time_ns"), F.lit("log").alias("kind"), "span_id", "service_name",
        F.col("body").alias("text"), F.col("severity_text").alias("status"), F.lit(None).cast("bigint").alias("duration_ns"))
    return found.unionByName(records)
