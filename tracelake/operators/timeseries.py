"""Dashboard time-series functions over stored metric points.

Range functions evaluate at ``t = start + i * step`` over the samples in
``(t - range, t]``. Instead of a self-join per evaluation time, each sample is
copied onto the (at most ``range / step``) evaluation times whose window
holds it; differences between consecutive samples are taken inside each
(series, evaluation time) window and every window statistic is then a plain
grouped aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.columns import series_key
from tracelake.functions.timeutil import (bucket_start, duration_micros, time_filter,
                                          to_utc)
from tracelake.operators.metrics import with_attributes

SERIES = ["metric_name", "service_name", "metric_type", "_series"]
# the remaining stored columns, so that only whole repeated rows count once
_ROW_IDENTITY = ["service_namespace", "service_instance_id", "deployment_environment",
                 "instrumentation_scope_name", "instrumentation_scope_version", "_resource"]


def _ns(value) -> int:
    t = to_utc(value)
    return int(t.timestamp()) * 1_000_000_000 + t.microsecond * 1000


def _eval_grid(start, end, step, range_):
    start_ns, end_ns = _ns(start), _ns(end)
    step_ns = duration_micros(step) * 1000
    range_ns = duration_micros(range_) * 1000
    if step_ns <= 0 or range_ns <= 0:
        raise ValueError("step and range must be positive")
    if end_ns < start_ns:
        raise ValueError("end must not precede start")
    return start_ns, end_ns, step_ns, range_ns, (end_ns - start_ns) // step_ns


def _samples(metrics: DataFrame, metric_name: str, start, end, range_) -> DataFrame:
    """Points of the metric that can fall into any window, exact repeats once."""
    lo = to_utc(start) - dt.timedelta(microseconds=duration_micros(range_))
    rows = time_filter(metrics, "timestamp", lo, end) \
        .where(F.col("metric_name") == F.lit(metric_name)) \
        .withColumn("_resource", series_key("resource_attributes"))
    return rows.select("metric_name", "service_name", "metric_type",
                       series_key("attributes").alias("_series"), "timestamp_ns", "value",
                       "bucket_counts", "explicit_bounds", *_ROW_IDENTITY)


def _windowed_increase(samples: DataFrame, keys: list[str], start_ns, end_ns, step_ns,
                       range_ns, n_steps) -> DataFrame:
    """Per series ``keys`` and evaluation time: sample count, first/last time,
    first value and the reset-aware increase inside ``(t - range, t]``.

    Samples are first copied onto the evaluation times whose window holds
    them; consecutive differences are then taken inside each (series, t)
    window, whose size is bounded by range / sample interval, so no series
    is ever ordered as a whole in one task.
    """
    ts = F.col("timestamp_ns")
    # evaluation indexes i with t_i >= ts and t_i - range < ts
    i_lo = F.greatest(F.lit(0), F.ceil((ts - F.lit(start_ns)) / F.lit(step_ns)).cast("long"))
    i_hi = F.least(F.lit(n_steps),
                   F.floor((ts + F.lit(range_ns - 1) - F.lit(start_ns)) / F.lit(step_ns))
                   .cast("long"))
    spread = (samples.where(i_lo <= i_hi)
              .withColumn("_i", F.explode(F.sequence(i_lo, i_hi)))
              .withColumn("_t", F.lit(start_ns) + F.col("_i") * F.lit(step_ns)))
    # rows are sorted by a hash of their window first: label arrays are slow to compare
    spread = spread.withColumn("_window", F.xxhash64(*keys, "_t"))
    order = Window.partitionBy("_window", *keys, "_t").orderBy("timestamp_ns", "value")
    prev = F.lag("value").over(order)
    delta = F.when(prev.isNull(), F.lit(0.0)) \
        .when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    with_delta = spread.withColumn("_delta", delta)
    return with_delta.groupBy("_window", *keys, "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp_ns").alias("_first_ns"),
        F.max("timestamp_ns").alias("_last_ns"),
        F.min_by("value", F.struct("timestamp_ns", "value")).alias("_first_v"),
        F.sum("_delta").alias("_inc"),
        F.max("explicit_bounds").alias("_bounds") if "explicit_bounds" in samples.columns
        else F.lit(None).alias("_bounds")).drop("_window")


def _extrapolated_rate(range_ns: int) -> Column:
    """Rate from window statistics, extending the sampled span towards the
    window edges (by half the mean gap when an edge is too far) and never
    back past where the counter would have been zero."""
    sampled = (F.col("_last_ns") - F.col("_first_ns")).cast("double") / 1e9
    gap = sampled / (F.col("_n") - 1)
    to_start = (F.col("_first_ns") - (F.col("_t") - F.lit(range_ns))).cast("double") / 1e9
    to_start = F.when(to_start >= gap * 1.1, gap / 2).otherwise(to_start)
    to_zero = sampled * F.col("_first_v") / F.col("_inc")
    to_start = F.when((F.col("_first_v") > 0) & (F.col("_inc") > 0) & (to_zero < to_start),
                      to_zero).otherwise(to_start)
    to_end = (F.col("_t") - F.col("_last_ns")).cast("double") / 1e9
    to_end = F.when(to_end >= gap * 1.1, gap / 2).otherwise(to_end)
    return F.col("_inc") * (sampled + to_start + to_end) / sampled / F.lit(range_ns / 1e9)


def counter_rate(metrics: DataFrame, metric_name: str, start, end, step="1 minute",
                 range_="5 minutes", filters: dict[str, str] | None = None) -> DataFrame:
    """Per-second increase of a counter per series at each evaluation time,
    allowing for resets; windows with fewer than two sample times give no row.
    Only series whose attributes match every pair of ``filters`` count."""
    return _keyed_counter_rate(with_attributes(metrics, filters), metric_name, start, end, step,
                               range_).drop("_series")


def _keyed_counter_rate(metrics, metric_name, start, end, step, range_) -> DataFrame:
    grid = _eval_grid(start, end, step, range_)
    samples = _samples(metrics, metric_name, start, end, range_) \
        .drop("bucket_counts", "explicit_bounds") \
        .dropDuplicates(SERIES + ["timestamp_ns", "value"] + _ROW_IDENTITY)
    stats = _windowed_increase(samples, SERIES, *grid)
    return (stats.where(F.col("_last_ns") > F.col("_first_ns"))
            .select(F.timestamp_micros(F.expr("cast(_t div 1000 as bigint)")).alias("ts"),
                    "service_name", F.map_from_entries("_series").alias("attributes"),
                    _extrapolated_rate(grid[3]).alias("rate"), "_series"))


def bucket_quantile(counts: Column, bounds: Column, q: Column) -> Column:
    """Quantile from per-bucket counts and upper bounds by linear
    interpolation inside the bucket holding rank ``q * total``. Bucket i
    covers (bound[i-1], bound[i]] with bound[-1] = 0; an extra last count is
    the +Inf bucket, answered with the highest finite bound. Total 0 is NULL."""
    c = F.transform(counts, lambda x: x.cast("double"))
    total = F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    rank = q * total
    cum = F.transform(c, lambda x, i: F.aggregate(F.slice(c, 1, i + 1), F.lit(0.0),
                                                  lambda a, y: a + y))
    pos = F.array_position(F.transform(cum, lambda v: v >= rank), True).cast("int")  # 1-based
    i0 = pos - 1
    nb = F.size(bounds).cast("int")
    upper = F.when(pos <= nb, F.element_at(bounds, F.greatest(pos, F.lit(1))))
    lower = F.when(pos > 1, F.element_at(bounds, F.greatest(pos - 1, F.lit(1)))) \
        .otherwise(F.lit(0.0))
    cum_before = F.when(pos > 1, F.element_at(cum, F.greatest(pos - 1, F.lit(1)))) \
        .otherwise(F.lit(0.0))
    count_i = F.element_at(c, F.greatest(pos, F.lit(1)))
    inside = lower + (upper - lower) * (rank - cum_before) / count_i
    highest = F.when(nb > 0, F.element_at(bounds, F.greatest(nb, F.lit(1))))
    return (F.when(total.isNull() | (total <= 0) | (pos <= 0) | i0.isNull(), F.lit(None))
            .when(pos > nb, highest)
            .otherwise(inside))


def histogram_quantile(metrics: DataFrame, metric_name: str, q: float = 0.95) -> DataFrame:
    """Quantile estimate per stored histogram point of the metric."""
    if not 0 <= q <= 1:
        raise ValueError("q must lie in [0, 1]")
    rows = metrics.where((F.col("metric_name") == F.lit(metric_name))
                         & (F.col("metric_type") == "histogram"))
    return rows.select("timestamp", "service_name", "attributes",
                       F.lit(float(q)).alias("q"),
                       bucket_quantile(F.col("bucket_counts"), F.col("explicit_bounds"),
                                       F.lit(float(q))).cast("double").alias("value"))


def latency_quantile_over_rate(metrics: DataFrame, metric_name: str, q: float, start, end,
                               step="1 minute", range_="5 minutes") -> DataFrame:
    """Quantile over a sliding window from per-bucket rates of a cumulative
    histogram: each bucket position is a counter (resets included)."""
    if not 0 <= q <= 1:
        raise ValueError("q must lie in [0, 1]")
    grid = _eval_grid(start, end, step, range_)
    points = _samples(metrics, metric_name, start, end, range_) \
        .dropDuplicates(SERIES + ["timestamp_ns", "value", "bucket_counts",
                                  "explicit_bounds"] + _ROW_IDENTITY)
    per_bucket = (points.select(*SERIES, "timestamp_ns", "explicit_bounds",
                                F.posexplode("bucket_counts").alias("_b", "value"))
                  .withColumn("value", F.col("value").cast("double")))
    keys = SERIES + ["_b"]
    stats = _windowed_increase(per_bucket, keys, *grid)
    rates = (stats.where(F.col("_last_ns") > F.col("_first_ns"))
             .withColumn("_rate", _extrapolated_rate(grid[3])))
    per_series = rates.groupBy(*SERIES, "_t").agg(
        F.array_sort(F.collect_list(F.struct("_b", "_rate"))).alias("_rates"),
        F.max("_bounds").alias("_bounds"))
    counts = F.transform(F.col("_rates"), lambda r: r["_rate"])
    return per_series.select(
        F.timestamp_micros(F.expr("cast(_t div 1000 as bigint)")).alias("ts"),
        "service_name", F.map_from_entries("_series").alias("attributes"),
        bucket_quantile(counts, F.col("_bounds"), F.lit(float(q))).cast("double")
        .alias("value"))


def gauge_at(metrics: DataFrame, metric_name: str, step="1 minute",
             capacity: float | None = None) -> DataFrame:
    """Latest value per series and epoch-aligned step (greatest timestamp_ns,
    ties by the larger value), optionally as a share of ``capacity``."""
    if capacity is not None and capacity <= 0:
        raise ValueError("capacity must be positive")
    rows = metrics.where(F.col("metric_name") == F.lit(metric_name)).select(
        bucket_start("timestamp", step).alias("ts"), *SERIES[:3],
        series_key("attributes").alias("_series"), "timestamp_ns", "value")
    latest = rows.groupBy("ts", *SERIES).agg(
        F.max_by("value", F.struct("timestamp_ns", "value")).alias("value"))
    share = (F.col("value") / F.lit(float(capacity))) if capacity else F.lit(None)
    return latest.select("ts", "service_name",
                         F.map_from_entries("_series").alias("attributes"), "value",
                         share.cast("double").alias("share"))


def success_rate(metrics: DataFrame, start, end, step="1 minute", range_="5 minutes",
                 total_metric: str = "api_requests_total",
                 error_metric: str = "api_request_errors_total",
                 fill_zero: bool = False) -> DataFrame:
    """Share of successful requests per label set and step from a request
    counter's and an error counter's rates. Label sets without an error rate
    drop out unless ``fill_zero``."""
    keys = ["ts", "service_name", "_series"]
    total = _keyed_counter_rate(metrics, total_metric, start, end, step, range_) \
        .select(*keys, "attributes", F.col("rate").alias("_total"))
    errors = _keyed_counter_rate(metrics, error_metric, start, end, step, range_) \
        .select(*keys, F.col("rate").alias("_err"))
    joined = total.join(errors, keys, "left" if fill_zero else "inner")
    err = F.coalesce("_err", F.lit(0.0)) if fill_zero else F.col("_err")
    pct = F.when(F.col("_total") == 0, F.lit(None)) \
        .otherwise((F.col("_total") - err) / F.col("_total") * 100.0)
    return joined.select("ts", "service_name", "attributes", pct.alias("success_pct"))
