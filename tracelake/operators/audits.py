"""Comparisons that point at trouble: lost spans, slower operations, new
dependencies, runaway traces and unusual gauge levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.columns import series_key
from tracelake.functions.quantiles import aggregate_with_percentiles, join_on_keys
from tracelake.functions.timeutil import bucket_start, ts_lit
from tracelake.operators.traces import dedupe_spans, is_error, trace_index, trace_tree_depth


def lost_span_audit(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """References to spans that the store does not hold, per kind of reference
    (parent, link, log), UTC hour and service of the referring record.

    Resent copies of a span refer once; references with a NULL or empty id do
    not count. References to the same span are counted before they are joined
    with the stored ids, so a span that very many records name is one row.
    """
    keys = ["kind", "hour", "service_name"]
    ids = ["trace_id", "span_id"]

    def references(kind: str, rows: DataFrame, trace: Column, span: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), bucket_start("timestamp", "1 hour").alias("hour"),
                           "service_name", trace.alias("trace_id"), span.alias("span_id"))

    distinct = dedupe_spans(spans.select(*ids, "parent_span_id", "links", "timestamp", "service_name"))
    linked = distinct.select("timestamp", "service_name", F.explode("links").alias("l"))
    found = (references("parent", distinct, F.col("trace_id"), F.col("parent_span_id"))
             .unionByName(references("link", linked, F.col("l.trace_id"), F.col("l.span_id")))
             .unionByName(references("log", logs, F.col("trace_id"), F.col("span_id")))
             .where((F.col("trace_id") != "") & (F.col("span_id") != ""))
             .groupBy(*keys, *ids).agg(F.count(F.lit(1)).alias("_n")))
    stored = spans.select(*ids).distinct().withColumn("_stored", F.lit(True))
    lost = F.col("_stored").isNull()
    return found.join(stored, ids, "left").groupBy(*keys).agg(
        F.sum("_n").alias("reference_count"),
        F.sum(F.when(lost, F.col("_n")).otherwise(0)).alias("lost_count"),
        F.count_if(lost).alias("lost_spans"))


def operation_regressions(spans: DataFrame, release) -> DataFrame:
    """Calls, exact p95 latency and error share of every operation before and
    from ``release`` on, worst slowdown first. Resent copies count once, and
    operations without spans in both periods are left out."""
    keys = ["service_name", "span_name", "span_kind"]
    rows = dedupe_spans(spans).select(*keys, (F.col("timestamp") >= ts_lit(release)).alias("_after"),
                                      "duration_ns", "status_code")
    stats = aggregate_with_percentiles(
        rows, [*keys, "_after"], "duration_ns", {"p95": 0.95},
        [F.count(F.lit(1)).alias("calls"),
         (F.count_if(is_error()) / F.count(F.lit(1)) * 100.0).alias("error_pct")])
    periods = {"before": ~F.col("_after"), "after": F.col("_after")}
    both = stats.groupBy(*keys).agg(*[
        F.max(F.when(period, F.col(c))).alias(f"{c}_{name}")
        for name, period in periods.items() for c in ("calls", "p95", "error_pct")])
    return (both.where(F.col("calls_before").isNotNull() & F.col("calls_after").isNotNull())
            .select(*keys, "calls_before", "calls_after", F.col("p95_before").alias("p95_before_ns"),
                    F.col("p95_after").alias("p95_after_ns"),
                    F.when(F.col("p95_before") != 0, F.col("p95_after") / F.col("p95_before")).alias("slowdown"),
                    "error_pct_before", "error_pct_after")
            .orderBy(F.desc_nulls_last("slowdown"), *keys))


def dependency_changes(dependencies: DataFrame, split) -> DataFrame:
    """Calls and errors of each service pair in the hourly dependency table
    before and from ``split`` on, and whether the pair is new, gone or kept."""
    after = F.col("timestamp") >= ts_lit(split)

    def total(column: str, period: Column) -> Column:
        return F.sum(F.when(period, F.col(column)).otherwise(0))

    pairs = dependencies.groupBy("parent_service", "child_service").agg(
        total("call_count", ~after).alias("calls_before"), total("call_count", after).alias("calls_after"),
        total("error_count", ~after).alias("errors_before"), total("error_count", after).alias("errors_after"),
        F.min("timestamp").alias("first_hour"), F.max("timestamp").alias("last_hour"))
    return pairs.withColumn("change", F.when(F.col("first_hour") >= ts_lit(split), "new")
                            .when(F.col("last_hour") < ts_lit(split), "gone").otherwise("kept"))


def trace_size_outliers(spans: DataFrame, factor: float = 3.0) -> DataFrame:
    """Traces with more than ``factor`` times the median span count or depth of
    all traces with the same root operation. Resent copies count once; traces
    without a root form a group of their own, and a depth below 1 counts as 1."""
    root = ["root_service_name", "root_span_name"]
    depths = trace_tree_depth(spans).groupBy("trace_id").agg(F.max("depth").alias("depth"))
    traces = (trace_index(dedupe_spans(spans)).select("trace_id", *root, "span_count")
              .join(depths, "trace_id", "left").withColumn("depth", F.coalesce("depth", F.lit(0))))
    for column in ("span_count", "depth"):
        usual = aggregate_with_percentiles(traces.select(*root, column), root, column, {f"usual_{column}": 0.5}, [F.count(F.lit(1)).alias("_n")])
        traces = join_on_keys(traces, usual.drop("_n"), root)
    return traces.where((F.col("span_count") > F.lit(factor) * F.col("usual_span_count"))
                        | (F.col("depth") > F.lit(factor) * F.greatest("usual_depth", F.lit(1.0))))


def metric_anomalies(hourly: DataFrame, k: float = 3.0) -> DataFrame:
    """Every stored hour of each gauge against the series' median level.

    An hour is an anomaly when it is further from the median than ``k`` times
    the median distance, taken as 1 % of the level at least. A series has one
    row an hour for as long as the table keeps them, so its window stays small.
    """
    rows = hourly.where(F.col("metric_type") == "gauge").select(
        "timestamp", "metric_name", "service_name", "attributes", series_key("attributes").alias("_series"),
        F.col("value_avg").alias("value"))
    series = Window.partitionBy("metric_name", "service_name", "_series")
    distance = F.abs(F.col("value") - F.col("usual"))
    return (rows.withColumn("usual", F.median("value").over(series))
            .withColumn("spread", F.greatest(F.median(distance).over(series), F.abs("usual") * 0.01))
            .withColumn("anomaly", distance > F.lit(float(k)) * F.col("spread")).drop("_series"))
