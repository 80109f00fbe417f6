"""Rollup maintenance as rows stream into the stores.

Every micro-batch writes mergeable partial rollup rows keyed by its batch id:
sums, counts, minima and maxima for metrics; counts and the earliest ten
bodies for error logs; bounds, service sets and a root candidate for the
trace index; exact counters plus a KLL sketch for span statistics. Late rows
simply add a partial row to their own (old) bucket; nothing is dropped.
Readers merge partials into one row per key, which equals the one-shot
rollup over all rows whatever the batch boundaries. A replayed batch
rewrites its own partials, so restarts never double count, and streams that
share a table never replace each other's rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracelake.operators import logs as log_ops
from tracelake.operators import metrics as metric_ops
from tracelake.operators import span_stats, traces
from tracelake.streaming.ingest import write_batch, writer_of


def _start(stream: DataFrame, process, checkpoint: str, trigger: dict | None, name: str
           ) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).queryName(name).start())


def start_metric_rollups(points: DataFrame, out_root: str,
                         trigger: dict | None = None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            for width, name in (("5 minutes", "metrics_5m"), ("1 hour", "metrics_1h")):
                write_batch(metric_ops.rollup_metrics(batch, width), f"{out_root}/{name}",
                            batch_id, "timestamp", granularity="month", writer=writer_of(batch))
        finally:
            batch.unpersist()
    return _start(points, process, f"{out_root}/_checkpoints/metrics", trigger,
                  "rollups-metrics")


def start_span_rollups(spans: DataFrame, out_root: str,
                       trigger: dict | None = None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            write_batch(traces.trace_index_partials(batch), f"{out_root}/trace_index",
                        batch_id, "min_timestamp", granularity="day", writer=writer_of(batch))
            write_batch(span_stats.span_stats_sketch_partials(batch),
                        f"{out_root}/span_stats_1h", batch_id, "timestamp",
                        granularity="month", writer=writer_of(batch))
        finally:
            batch.unpersist()
    return _start(spans, process, f"{out_root}/_checkpoints/spans", trigger, "rollups-spans")


def start_log_rollups(logs: DataFrame, out_root: str,
                      trigger: dict | None = None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        partials = log_ops.log_error_partials(batch)
        write_batch(partials, f"{out_root}/log_errors_1h", batch_id, "timestamp",
                    granularity="month", writer=writer_of(batch))
    return _start(logs, process, f"{out_root}/_checkpoints/logs", trigger, "rollups-logs")


def _partials(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).drop("batch", "writer", "month", "date")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_metric_rollup(spark: SparkSession, out_root: str, tier: str = "5m") -> DataFrame | None:
    """The merged metric rollup as readers see it: one row per key."""
    partials = _partials(spark, f"{out_root}/metrics_{tier}")
    return None if partials is None else metric_ops.merge_rollups(partials)


def read_trace_index(spark: SparkSession, out_root: str) -> DataFrame | None:
    partials = _partials(spark, f"{out_root}/trace_index")
    return None if partials is None else traces.merge_trace_index_partials(partials)


def read_span_stats(spark: SparkSession, out_root: str) -> DataFrame | None:
    partials = _partials(spark, f"{out_root}/span_stats_1h")
    return None if partials is None else \
        span_stats.merge_span_stats_sketches(partials).drop("duration_sketch")


def read_log_errors(spark: SparkSession, out_root: str) -> DataFrame | None:
    partials = _partials(spark, f"{out_root}/log_errors_1h")
    return None if partials is None else log_ops.merge_log_error_partials(partials)
