"""Panels of the telemetry services' own dashboards over scraped samples.

Counters become per-second rates over a sliding window, gauges their newest
value in it, and histogram buckets quantiles of their rates. Samples are copied
onto the minutes whose window holds them, so no series is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import series_key
from tracelake.operators.timeseries import _extrapolated_rate, _windowed_increase

MINUTE = 60_000_000_000
WINDOW = 5 * MINUTE
#: Panel: (metric, labels that a series must have).
RATES = {
    "spans_received": ("received_spans_total", {}),
    "logs_received": ("received_logs_total", {}),
    "metrics_received": ("received_metrics_total", {}),
    "writes_ok": ("storage_writes_total", {"status": "success"}),
    "writes_failed": ("storage_writes_total", {"status": "error"}),
    "queries": ("query_duration_seconds_count", {}),
    "query_errors": ("query_errors_total", {}),
}
NEWEST = {"memory": "memory_usage_bytes", "queue": "queue_size"}
#: Panel: (histogram, quantile).
QUANTILES = {
    "write_p95": ("storage_write_duration_seconds_bucket", 0.95),
    "batch_p50": ("batch_size_bucket", 0.5),
    "batch_p95": ("batch_size_bucket", 0.95),
    "query_p50": ("query_duration_seconds_bucket", 0.5),
    "query_p95": ("query_duration_seconds_bucket", 0.95),
    "query_p99": ("query_duration_seconds_bucket", 0.99),
}
SERIES = ["metric_name", "instance", "_labels"]
ROW = ["panel", "_t", "instance", "_labels", "value"]


def _panels(rows: DataFrame, panels: Column, value: Column) -> DataFrame:
    """One row for every panel in the array ``panels`` that shows this series."""
    return rows.withColumn("value", value).withColumn("panel", F.explode(F.array_compact(panels))).select(*ROW)


def _has(name: str, text: str) -> Column:
    return F.exists("_labels", lambda e: (e["key"] == name) & (e["value"] == text))


def _with_quantile(rows: DataFrame) -> DataFrame:
    """Add ``value``, the quantile ``q`` of ``buckets``: (upper bound, cumulative rate) pairs in order
    of the bound, linear inside a bucket. The last finite bound answers for the +Inf bucket; without
    that one's rate it is NULL.

    The bucket that holds the rank and the one before it are columns, so that each is looked up once.
    """
    last, reached, before = F.element_at("buckets", -1), F.col("_reached"), F.col("_before")
    rank = last["rate"] * F.col("q")
    rows = rows.withColumn("_rank", rank)
    rows = rows.withColumn("_reached", F.try_element_at(
        F.filter("buckets", lambda b: b["rate"] >= F.col("_rank") * (1 - 1e-9)), F.lit(1)))
    rows = rows.withColumn("_before", F.try_element_at(F.filter("buckets", lambda b: b["le"] < reached["le"]), F.lit(-1)))
    some = before.isNotNull()
    lower = F.when(some, before["le"]).otherwise(0.0)
    rate = F.when(some, before["rate"]).otherwise(0.0)
    inside = lower + (reached["le"] - lower) * (F.col("_rank") - rate) / (reached["rate"] - rate)
    infinite = F.lit(float("inf"))
    return rows.withColumn("value", F.when((last["le"] == infinite) & (last["rate"] > 0),
                                           F.when(reached["le"] < infinite, inside).when(some, lower)))


def collector_dashboards(samples: DataFrame) -> DataFrame:
    """Value of every panel per series and full UTC minute between the first and
    the last sample: ``panel``, ``ts``, ``instance``, ``labels``, ``value``.

    Samples of a series at one time count once, with the greatest value. Series
    that differ only in ``le`` form one histogram.
    """
    first, last = samples.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    start = -(-(first or 0) * 1000 // MINUTE) * MINUTE
    steps = ((last or 0) * 1000 - start) // MINUTE
    points = samples.groupBy("metric_name", "instance", series_key("labels").alias("_labels"),
                             (F.unix_micros("timestamp") * 1000).alias("timestamp_ns")).agg(F.max("value").alias("value"))
    if steps < 0:
        points = points.limit(0)
    gauge = F.col("metric_name").isin(*NEWEST.values())
    used = F.col("metric_name").isin(*{m for m, _ in [*RATES.values(), *QUANTILES.values()]})
    stats = _windowed_increase(points.where(used), SERIES, start, start + steps * MINUTE, MINUTE, WINDOW, steps)
    rates = (stats.where(F.col("_last_ns") > F.col("_first_ns"))
             .select(*SERIES, "_t", _extrapolated_rate(WINDOW).alias("rate")))

    def shows(metric: str, labels: dict[str, str]) -> Column:
        fits = F.col("metric_name") == metric
        for name, text in labels.items():
            fits &= _has(name, text)
        return fits

    def rated(*panels: str) -> DataFrame:
        # the condition on the metric reaches the scan, so that only its own samples are spread over windows
        own = rates.where(F.col("metric_name").isin(*{RATES[p][0] for p in panels}))
        return _panels(own, F.array(*[F.when(shows(*RATES[p]), F.lit(p)) for p in panels]), F.col("rate"))

    success = (rated("queries", "query_errors").groupBy("_t", "instance", "_labels")
               .agg(F.max(F.when(F.col("panel") == "queries", F.col("value"))).alias("all"),
                    F.max(F.when(F.col("panel") == "query_errors", F.col("value"))).alias("bad"))
               .where(F.col("all").isNotNull() & F.col("bad").isNotNull())
               .select(F.lit("query_success_pct").alias("panel"), "_t", "instance", "_labels",
                       F.when(F.col("all") != 0, (F.col("all") - F.col("bad")) / F.col("all") * 100).alias("value")))

    minute = F.ceil((F.col("timestamp_ns") - start) / MINUTE)
    until = F.least(F.lit(steps), F.floor((F.col("timestamp_ns") + (WINDOW - 1) - start) / MINUTE))
    since = F.greatest(F.lit(0), minute)
    newest = (points.where(gauge & (since <= until)).withColumn("_i", F.explode(F.sequence(since, until)))
              .groupBy(*SERIES, (F.lit(start) + F.col("_i") * MINUTE).alias("_t"))
              .agg(F.max_by("value", "timestamp_ns").alias("value")))
    gauges = _panels(newest, F.array(*[F.when(F.col("metric_name") == m, F.lit(p)) for p, m in NEWEST.items()]), F.col("value"))

    bound = F.element_at(F.filter("_labels", lambda e: e["key"] == "le"), 1)["value"]
    buckets = (rates.where(F.col("metric_name").isin(*{m for m, _ in QUANTILES.values()}))
               .where(F.exists("_labels", lambda e: e["key"] == "le"))
               .withColumn("le", F.when(bound == "+Inf", float("inf")).otherwise(bound.try_cast("double")))
               .groupBy("metric_name", "instance", F.filter("_labels", lambda e: e["key"] != "le").alias("_labels"), "_t")
               .agg(F.array_sort(F.collect_list(F.struct("le", "rate"))).alias("buckets")))
    asked = F.array_compact(F.array(*[
        F.when(F.col("metric_name") == metric, F.struct(F.lit(panel).alias("panel"), F.lit(q).alias("q")))
        for panel, (metric, q) in QUANTILES.items()]))
    quantiles = _with_quantile(buckets.select("instance", "_labels", "_t", "buckets", F.inline(asked))).select(*ROW)

    return (rated(*RATES).unionByName(success).unionByName(gauges).unionByName(quantiles)
            .select("panel", F.timestamp_micros(F.expr("cast(_t div 1000 as bigint)")).alias("ts"), "instance",
                    F.map_from_entries("_labels").alias("labels"), "value"))
