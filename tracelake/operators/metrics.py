"""Metric rollups and time-bucketed metric queries.

A series is (metric_name, service_name, metric_type, attribute map), where
maps with the same entries in any order are the same series. Maps cannot be
compared in Spark, so grouping uses the sorted entry array
(:func:`series_key`) and the map is rebuilt from it on output.

Rollup rows are mergeable partials (sum, count, min, max), so rollups built
from separate batches merge exactly into the one-shot result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.columns import series_key
from tracelake.functions.timeutil import bucket_start, time_filter, to_duration, to_utc

ROLLUP_KEYS = ["timestamp", "metric_name", "service_name", "metric_type", "_series"]
AGGREGATIONS = ("avg", "min", "max", "sum", "count")
TIER_WIDTHS = {"5m": "5 minutes", "1h": "1 hour"}


def rollup_metrics(metrics: DataFrame, width="5 minutes") -> DataFrame:
    """avg, min, max, sum and count of ``value`` per epoch-aligned bucket and
    series (histogram buckets are not kept)."""
    width = TIER_WIDTHS.get(width, width)
    rows = metrics.select(bucket_start("timestamp", width).alias("timestamp"),
                          "metric_name", "service_name", "metric_type",
                          series_key("attributes").alias("_series"), "value")
    out = rows.groupBy(*ROLLUP_KEYS).agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"))
    return _finish_rollup(out)


def _finish_rollup(df: DataFrame) -> DataFrame:
    return df.select(
        "timestamp", "metric_name", "service_name", "metric_type",
        F.map_from_entries("_series").alias("attributes"),
        (F.col("value_sum") / F.col("value_count")).alias("value_avg"),
        "value_min", "value_max", "value_sum", "value_count")


def merge_rollups(partials: DataFrame, width=None) -> DataFrame:
    """Merge rollup rows of one key into one (sums and counts added, min of
    minima, max of maxima, avg = sum / count). With ``width`` the buckets are
    coarsened first, e.g. five-minute rows into hourly ones."""
    ts = F.col("timestamp") if width is None else bucket_start("timestamp", width)
    rows = partials.select(ts.alias("timestamp"), "metric_name", "service_name",
                           "metric_type", series_key("attributes").alias("_series"),
                           "value_sum", "value_count", "value_min", "value_max")
    out = rows.groupBy(*ROLLUP_KEYS).agg(
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_count").alias("value_count"),
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"))
    return _finish_rollup(out)


def merge_rollup_partials(metrics: DataFrame, batch_rows: int = 10000) -> DataFrame:
    """Rollups of consecutive batches of ``batch_rows`` stored rows (in scan
    order), merged into one row per key; equal to the one-shot rollup.

    A row's position is its partition's offset (a running sum over per-
    partition counts, one small row per partition, broadcast) plus its index
    inside the partition.
    """
    indexed = (metrics.withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mid").alias("_m0"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    position = F.col("_off") + F.col("_mid") - F.col("_m0")
    batched = (indexed.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
               .withColumn("_batch", F.floor(position / F.lit(int(batch_rows)))))
    rows = batched.select(bucket_start("timestamp", "5 minutes").alias("timestamp"),
                          "metric_name", "service_name", "metric_type",
                          series_key("attributes").alias("_series"), "value", "_batch")
    partials = _finish_rollup(rows.groupBy(*ROLLUP_KEYS, "_batch").agg(
        F.sum("value").alias("value_sum"), F.count("value").alias("value_count"),
        F.min("value").alias("value_min"), F.max("value").alias("value_max")))
    return merge_rollups(partials)


def _check_aggregation(aggregation: str) -> str:
    agg = (aggregation or "avg").lower()
    if agg not in AGGREGATIONS:
        raise ValueError(f"aggregation must be one of {AGGREGATIONS}")
    return agg


def _require(metric_name, start_time, end_time):
    if not metric_name:
        raise ValueError("metric_name is required")
    if start_time is None or end_time is None or start_time == "" or end_time == "":
        raise ValueError("start_time and end_time are required")


def with_attributes(rows: DataFrame, filters: dict[str, str] | None) -> DataFrame:
    """Rows whose attributes hold every pair of ``filters``."""
    for key, value in (filters or {}).items():
        rows = rows.where(F.try_element_at(F.col("attributes"), F.lit(key)) == F.lit(value))
    return rows


def query_metrics_raw(metrics: DataFrame, metric_name: str, start_time, end_time,
                      service_name: str = "", aggregation: str = "avg") -> DataFrame:
    """Aggregate raw points of one metric per epoch-aligned five-minute bucket
    (inclusive time bounds; all series together; no gap filling)."""
    _require(metric_name, start_time, end_time)
    agg = _check_aggregation(aggregation)
    rows = time_filter(metrics, "timestamp", start_time, end_time) \
        .where(F.col("metric_name") == F.lit(metric_name))
    if service_name:
        rows = rows.where(F.col("service_name") == F.lit(service_name))
    value = {"avg": F.avg("value"), "min": F.min("value"), "max": F.max("value"),
             "sum": F.sum("value"), "count": F.count("value")}[agg]
    return (rows.groupBy(bucket_start("timestamp", "5 minutes").alias("ts"))
            .agg(value.cast("double").alias("value")).orderBy("ts"))


def query_rollup_tier(rollup: DataFrame, metric_name: str, start_time, end_time,
                      service_name: str = "", aggregation: str = "avg",
                      weighted: bool = True) -> DataFrame:
    """Answer a metric query from a rollup tier: buckets whose start lies in
    [start_time, end_time], merged over all matching series."""
    _require(metric_name, start_time, end_time)
    agg = _check_aggregation(aggregation)
    rows = time_filter(rollup, "timestamp", start_time, end_time) \
        .where(F.col("metric_name") == F.lit(metric_name))
    if service_name:
        rows = rows.where(F.col("service_name") == F.lit(service_name))
    if agg == "avg":
        value = (F.sum("value_sum") / F.sum("value_count")) if weighted else F.avg("value_avg")
    else:
        value = {"min": F.min("value_min"), "max": F.max("value_max"),
                 "sum": F.sum("value_sum"), "count": F.sum("value_count")}[agg]
    return (rows.groupBy(F.col("timestamp").alias("ts"))
            .agg(value.cast("double").alias("value")).orderBy("ts"))


def query_metrics_5m(metrics: DataFrame, metric_name: str, start_time, end_time,
                     service_name: str = "", aggregation: str = "avg",
                     weighted: bool = True, rollup: DataFrame | None = None) -> DataFrame:
    """Metric query on the five-minute tier (built from ``metrics`` when no
    stored rollup is given)."""
    tier = rollup if rollup is not None else rollup_metrics(
        _prefilter(metrics, metric_name, start_time, end_time, "5 minutes"), "5 minutes")
    return query_rollup_tier(tier, metric_name, start_time, end_time, service_name,
                             aggregation, weighted)


def query_metrics_1h(metrics: DataFrame, metric_name: str, start_time, end_time,
                     service_name: str = "", aggregation: str = "avg",
                     weighted: bool = True, rollup: DataFrame | None = None) -> DataFrame:
    """Metric query on the hourly tier, one point per hour."""
    tier = rollup if rollup is not None else rollup_metrics(
        _prefilter(metrics, metric_name, start_time, end_time, "1 hour"), "1 hour")
    return query_rollup_tier(tier, metric_name, start_time, end_time, service_name,
                             aggregation, weighted)


def _prefilter(metrics: DataFrame, metric_name, start_time, end_time, width) -> DataFrame:
    """Raw rows that can fall in buckets starting inside the range: the
    rollup of the pruned rows equals the pruned rollup."""
    _require(metric_name, start_time, end_time)
    last_end = to_utc(end_time) + to_duration(width)
    return time_filter(metrics, "timestamp", to_utc(start_time), last_end,
                       end_inclusive=False).where(F.col("metric_name") == F.lit(metric_name))


def choose_tier(start_time, now) -> str:
    """Tier by the age of the range start: > 90 days hourly, > 30 days
    five-minute, otherwise raw points."""
    age = to_utc(now) - to_utc(start_time)
    if age > to_duration("90 days"):
        return "1h"
    if age > to_duration("30 days"):
        return "5m"
    return "raw"


def query_metrics(metrics: DataFrame, metric_name: str, start_time, end_time, now,
                  service_name: str = "", aggregation: str = "avg",
                  rollup_5m: DataFrame | None = None,
                  rollup_1h: DataFrame | None = None) -> DataFrame:
    """One tier, picked by :func:`choose_tier`, answers the whole range."""
    tier = choose_tier(start_time, now)
    if tier == "1h":
        return query_metrics_1h(metrics, metric_name, start_time, end_time, service_name,
                                aggregation, rollup=rollup_1h)
    if tier == "5m":
        return query_metrics_5m(metrics, metric_name, start_time, end_time, service_name,
                                aggregation, rollup=rollup_5m)
    return query_metrics_raw(metrics, metric_name, start_time, end_time, service_name,
                             aggregation)


def query_metrics_grouped(metrics: DataFrame, metric_name: str, start_time, end_time,
                          service_name: str = "", aggregation: str = "avg",
                          step="5 minutes", group_by: str | None = None,
                          filters: dict[str, str] | None = None) -> DataFrame:
    """Aggregate per epoch-aligned ``step`` and per value of one attribute
    (NULL label when absent), keeping points whose attributes match every
    pair of ``filters``."""
    _require(metric_name, start_time, end_time)
    agg = _check_aggregation(aggregation)
    rows = time_filter(metrics, "timestamp", start_time, end_time) \
        .where(F.col("metric_name") == F.lit(metric_name))
    if service_name:
        rows = rows.where(F.col("service_name") == F.lit(service_name))
    rows = with_attributes(rows, filters)
    label = (F.try_element_at(F.col("attributes"), F.lit(group_by)) if group_by
             else F.lit(None).cast("string"))
    value = {"avg": F.avg("value"), "min": F.min("value"), "max": F.max("value"),
             "sum": F.sum("value"), "count": F.count("value")}[agg]
    return (rows.groupBy(bucket_start("timestamp", step).alias("ts"), label.alias("label"))
            .agg(value.cast("double").alias("value")).orderBy("ts", "label"))


def metric_series_cardinality(metrics: DataFrame) -> DataFrame:
    """Distinct series (attribute sets) and points per metric, service and
    UTC day. Series are de-duplicated by a first group-by and counted by a
    second, so no group ever holds a set of series in memory."""
    series = (metrics.groupBy(F.to_date("timestamp").alias("date"), "metric_name",
                              "service_name", series_key("attributes").alias("_series"))
              .agg(F.count(F.lit(1)).alias("_points")))
    return series.groupBy("date", "metric_name", "service_name").agg(
        F.count(F.lit(1)).alias("series"), F.sum("_points").alias("points"))
