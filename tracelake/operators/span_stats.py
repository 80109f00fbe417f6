"""Per-service and per-operation span statistics.

All of these are hash aggregates with partial (map-side) aggregation, so a
service that holds a large share of the spans does not end up in one task.
Exact percentiles go through :func:`exact_percentiles`, which range-partitions
the values rather than buffering a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.columns import map_get_or_empty
from tracelake.functions.quantiles import aggregate_with_percentiles
from tracelake.functions.timeutil import bucket_start, time_filter, to_duration, to_utc, ts_lit


def is_error():
    return F.col("status_code") == "error"
DEFAULT_DURATION_BOUNDS = (0.001, 0.01, 0.1, 0.5, 1.0, 5.0, 10.0)


def _lookback_rows(spans: DataFrame, now, lookback, strict: bool) -> DataFrame:
    start = to_utc(now) - to_duration(lookback)
    return time_filter(spans, "timestamp", start=start, start_inclusive=not strict)


def service_stats(spans: DataFrame, now, lookback="1 hour") -> DataFrame:
    """Per service over ``timestamp >= now - lookback`` (no upper bound):
    span_count, avg_duration_ns, exact p95_duration_ns and error_count,
    busiest service first."""
    rows = _lookback_rows(spans, now, lookback, strict=False).select(
        "service_name", "duration_ns", "status_code")
    stats = aggregate_with_percentiles(
        rows, ["service_name"], "duration_ns", {"p95_duration_ns": 0.95},
        [F.count(F.lit(1)).alias("span_count"),
         F.avg("duration_ns").alias("avg_duration_ns"),
         F.count_if(is_error()).alias("error_count")])
    return (stats
            .select("service_name", "span_count", "avg_duration_ns", "p95_duration_ns",
                    "error_count")
            .orderBy(F.desc("span_count"), F.asc("service_name")))


def service_stats_approx(spans: DataFrame, now, lookback="1 hour",
                         accuracy: int = 10000) -> DataFrame:
    """As :func:`service_stats` with a sketch-based p95 (rank error 1/accuracy);
    one pass, constant memory per group."""
    rows = _lookback_rows(spans, now, lookback, strict=False)
    return (rows.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.avg("duration_ns").alias("avg_duration_ns"),
        F.percentile_approx("duration_ns", 0.95, accuracy).cast("double")
        .alias("p95_duration_ns"),
        F.count_if(is_error()).alias("error_count"))
        .orderBy(F.desc("span_count"), F.asc("service_name")))


def top_services(spans: DataFrame, now, lookback="1 hour", k: int = 10) -> DataFrame:
    """The k services with most spans in ``timestamp > now - lookback``."""
    if k < 0:
        raise ValueError("k must not be negative")
    rows = _lookback_rows(spans, now, lookback, strict=True)
    return (rows.groupBy("service_name").agg(F.count(F.lit(1)).alias("span_count"))
            .orderBy(F.desc("span_count"), F.asc("service_name")).limit(k))


def ingest_rate(spans: DataFrame, now, lookback="1 hour") -> DataFrame:
    """Spans per UTC minute over ``timestamp > now - lookback``, and per second."""
    rows = _lookback_rows(spans, now, lookback, strict=True)
    return (rows.groupBy(bucket_start("timestamp", "1 minute").alias("time"))
            .agg(F.count(F.lit(1)).alias("span_count"))
            .withColumn("rate", F.col("span_count") / F.lit(60.0))
            .orderBy("time"))


def error_rate(spans: DataFrame, now, lookback="1 hour") -> DataFrame:
    """Error spans as a percentage of all spans per UTC minute and service."""
    rows = _lookback_rows(spans, now, lookback, strict=True)
    return (rows.groupBy(bucket_start("timestamp", "1 minute").alias("time"), "service_name")
            .agg((F.count_if(is_error()) / F.count(F.lit(1)) * 100.0).alias("error_rate"))
            .orderBy("time", "service_name"))


def http_route(attrs: str | Column = "attributes") -> Column:
    return map_get_or_empty(attrs, "http.route")


def route_rate_1m(spans: DataFrame) -> DataFrame:
    """Server spans per UTC minute, service and ``http.route`` ('' if absent)."""
    return (spans.where(F.col("span_kind") == "server")
            .groupBy(bucket_start("timestamp", "1 minute").alias("timestamp"),
                     "service_name", http_route().alias("http_route"))
            .agg(F.count(F.lit(1)).alias("request_count")))


def cumulative_histogram(df: DataFrame, value: Column, bounds, by: list[str],
                         sum_of: Column | None = None) -> DataFrame:
    """Observations as cumulative ``le`` buckets per group, with ``_sum`` (of
    ``sum_of``, default the value) and ``count``: one row per bound plus
    ``le = +Inf`` (all observations). One pass of conditional counts,
    aggregated map-side before the shuffle."""
    les = sorted(float(b) for b in bounds)
    aggs = [F.count_if(value <= F.lit(le)).alias(f"_b{i}") for i, le in enumerate(les)]
    per_group = df.groupBy(*by).agg(
        *aggs, F.sum(value if sum_of is None else sum_of).alias("_sum"),
        F.count(value).alias("count"))
    buckets = [F.struct(F.lit(le).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
               for i, le in enumerate(les)]
    buckets.append(F.struct(F.lit(float("inf")).alias("le"),
                            F.col("count").alias("bucket_count")))
    return per_group.select(*by, "_sum", "count", F.inline(F.array(*buckets)))


def duration_histogram(spans: DataFrame, bounds=DEFAULT_DURATION_BOUNDS) -> DataFrame:
    """Cumulative histogram of span durations in seconds per service, with
    sum and count (the sum is taken over exact nanoseconds)."""
    hist = cumulative_histogram(spans, F.col("duration_ns") / F.lit(1e9), bounds,
                                ["service_name"], F.col("duration_ns").cast("decimal(38,0)"))
    return hist.select("service_name", "le", "bucket_count",
                       (F.col("_sum") / F.lit(1e9)).cast("double").alias("sum_seconds"),
                       "count")


SPAN_STATS_KEYS = ["timestamp", "service_name", "span_name", "span_kind"]


def _hourly(spans: DataFrame) -> DataFrame:
    return spans.select(bucket_start("timestamp", "1 hour").alias("timestamp"),
                        "service_name", "span_name", "span_kind", "duration_ns",
                        "status_code")


def _span_exact_columns() -> list:
    return [F.count(F.lit(1)).alias("call_count"),
            F.count_if(is_error()).alias("error_count"),
            F.avg("duration_ns").alias("avg_duration_ns"),
            F.min("duration_ns").alias("min_duration_ns"),
            F.max("duration_ns").alias("max_duration_ns")]


def span_stats_hourly(spans: DataFrame) -> DataFrame:
    """Per UTC hour, service, operation and kind: calls, errors, duration
    average, extremes and exact p50/p95/p99."""
    return aggregate_with_percentiles(
        _hourly(spans), SPAN_STATS_KEYS, "duration_ns",
        {"p50_duration_ns": 0.5, "p95_duration_ns": 0.95, "p99_duration_ns": 0.99},
        _span_exact_columns())


def span_stats_sketch_partials(spans: DataFrame, sketch_k: int = 800) -> DataFrame:
    """Mergeable partial rows for hourly span statistics: exact sums and
    counts plus a KLL sketch of durations per group."""
    rows = _hourly(spans)
    return rows.groupBy(*SPAN_STATS_KEYS).agg(
        F.count(F.lit(1)).alias("call_count"),
        F.count_if(is_error()).alias("error_count"),
        F.sum(F.col("duration_ns").cast("decimal(38,0)")).alias("duration_sum"),
        F.min("duration_ns").alias("min_duration_ns"),
        F.max("duration_ns").alias("max_duration_ns"),
        F.kll_sketch_agg_bigint("duration_ns", F.lit(sketch_k)).alias("duration_sketch"))


def merge_span_stats_sketches(partials: DataFrame, keys: list[str] = SPAN_STATS_KEYS) -> DataFrame:
    """Merge partial rows into one row per group and read the percentiles
    from the merged sketch."""
    merged = partials.groupBy(*keys).agg(
        F.sum("call_count").alias("call_count"),
        F.sum("error_count").alias("error_count"),
        F.sum("duration_sum").alias("duration_sum"),
        F.min("min_duration_ns").alias("min_duration_ns"),
        F.max("max_duration_ns").alias("max_duration_ns"),
        F.kll_merge_agg_bigint("duration_sketch").alias("duration_sketch"))
    return merged.select(
        *keys, "call_count", "error_count",
        (F.col("duration_sum").cast("double") / F.col("call_count")).alias("avg_duration_ns"),
        "min_duration_ns", "max_duration_ns",
        *[F.kll_sketch_get_quantile_bigint("duration_sketch", F.lit(p)).cast("double")
          .alias(name) for name, p in (("p50_duration_ns", 0.5), ("p95_duration_ns", 0.95),
                                       ("p99_duration_ns", 0.99))],
        "duration_sketch")


def operation_latency(partials: DataFrame, start, end) -> DataFrame:
    """Statistics of every operation over the full hours from ``start`` to before
    ``end``, from the stored rows of :func:`span_stats_sketch_partials` alone."""
    hours = partials.where((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))
    return merge_span_stats_sketches(hours, SPAN_STATS_KEYS[1:]).drop("duration_sketch")


def span_stats_hourly_sketch(spans: DataFrame) -> DataFrame:
    """Hourly span statistics with sketch percentiles (state kept mergeable)."""
    return merge_span_stats_sketches(span_stats_sketch_partials(spans)).drop("duration_sketch")


def error_burst_windows(spans: DataFrame, threshold_pct: float = 5.0,
                        min_minutes: int = 2) -> DataFrame:
    """Per service, runs of consecutive UTC minutes whose error share is above
    ``threshold_pct`` and that last at least ``min_minutes``: incidents
    rather than single spikes. Spans are first reduced to one row per service
    and minute (partial aggregation); the run numbering then orders only
    those minute rows per service."""
    minutes = (spans.groupBy("service_name",
                             F.floor(F.unix_micros("timestamp") / 60_000_000).alias("_minute"))
               .agg(F.count(F.lit(1)).alias("spans"), F.count_if(is_error()).alias("errors"))
               .where(F.col("errors") * 100.0 > F.col("spans") * F.lit(float(threshold_pct))))
    order = Window.partitionBy("service_name").orderBy("_minute")
    runs = minutes.withColumn("_run", F.col("_minute") - F.row_number().over(order))
    bursts = runs.groupBy("service_name", "_run").agg(
        F.min("_minute").alias("_first"), F.max("_minute").alias("_last"),
        F.count(F.lit(1)).alias("minutes"), F.sum("spans").alias("spans"),
        F.sum("errors").alias("errors"))
    return (bursts.where(F.col("minutes") >= min_minutes)
            .select("service_name",
                    F.timestamp_micros((F.col("_first") * 60_000_000).cast("long")).alias("start"),
                    F.timestamp_micros(((F.col("_last") + 1) * 60_000_000).cast("long"))
                    .alias("end"),
                    "minutes", "spans", "errors",
                    (F.col("errors") / F.col("spans") * 100.0).alias("error_pct")))
