"""Continuous dashboard windows over the span and metric streams.

Each query is a watermarked tumbling-window aggregate. Rows older than the
watermark (the greatest event time seen so far minus the delay) may be
dropped; every other row is counted. Each micro-batch appends the windows it
changed, with their current totals, to an append-only output table under
its batch id (a replayed batch rewrites only its own partition), and readers
keep the newest version of each window, so restarts from the checkpoint
never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.functions.columns import map_get_or_empty, series_key
from tracelake.sources.tables import read_store
from tracelake.streaming.ingest import write_batch

DEFAULT_DELAY = "10 minutes"


def _is_error():
    return F.col("status_code") == "error"


def live_ingest_rate(spans: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    return (spans.withWatermark("timestamp", delay)
            .groupBy(F.window("timestamp", "1 minute"))
            .agg(F.count(F.lit(1)).alias("span_count"))
            .select(F.col("window.start").alias("time"), "span_count",
                    (F.col("span_count") / 60.0).alias("rate")))


def live_error_rate(spans: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    return (spans.withWatermark("timestamp", delay)
            .groupBy(F.window("timestamp", "1 minute"), "service_name")
            .agg(F.count(F.lit(1)).alias("span_count"),
                 F.count_if(_is_error()).alias("error_count"))
            .select(F.col("window.start").alias("time"), "service_name", "span_count",
                    "error_count",
                    (F.col("error_count") / F.col("span_count") * 100.0).alias("error_rate")))


def live_route_rate(spans: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    return (spans.where(F.col("span_kind") == "server")
            .withWatermark("timestamp", delay)
            .groupBy(F.window("timestamp", "1 minute"), "service_name",
                     map_get_or_empty("attributes", "http.route").alias("http_route"))
            .agg(F.count(F.lit(1)).alias("request_count"))
            .select(F.col("window.start").alias("timestamp"), "service_name", "http_route",
                    "request_count"))


def live_metrics_5m(points: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    return (points.withWatermark("timestamp", delay)
            .groupBy(F.window("timestamp", "5 minutes"), "metric_name", "service_name",
                     "metric_type", series_key("attributes").alias("_series"))
            .agg(F.sum("value").alias("value_sum"), F.count("value").alias("value_count"),
                 F.min("value").alias("value_min"), F.max("value").alias("value_max"))
            .select(F.col("window.start").alias("timestamp"), "metric_name", "service_name",
                    "metric_type", F.map_from_entries("_series").alias("attributes"),
                    (F.col("value_sum") / F.col("value_count")).alias("value_avg"),
                    "value_min", "value_max", "value_sum", "value_count"))


LIVE = {
    "ingest_rate": (live_ingest_rate, ["time"]),
    "error_rate": (live_error_rate, ["time", "service_name"]),
    "route_rate": (live_route_rate, ["timestamp", "service_name", "http_route"]),
    "metrics_5m": (live_metrics_5m, ["timestamp", "metric_name", "service_name",
                                     "metric_type", "_series"]),
}


def start_live(stream: DataFrame, op: str, out_path: str, checkpoint: str,
               delay: str = DEFAULT_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Start one live window query writing changed windows per micro-batch."""
    build, _ = LIVE[op]
    windows = build(stream, delay)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch(batch, out_path, batch_id, None)

    return (windows.writeStream.outputMode("update").foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).queryName(f"live-{op}").start())


def read_live(spark: SparkSession, out_path: str, op: str, schema) -> DataFrame:
    """The newest version of every window written by :func:`start_live`
    (``schema``: that of the live query's output)."""
    _, keys = LIVE[op]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    rows = read_store(spark, out_path, f"{ddl}, batch bigint")
    key_cols = [series_key("attributes") if k == "_series" else F.col(k) for k in keys]
    newest = Window.partitionBy(*key_cols).orderBy(F.desc("batch"))
    return (rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1)
            .drop("_rn", "batch"))
