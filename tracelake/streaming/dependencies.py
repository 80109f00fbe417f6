"""Service dependencies kept current while spans stream in, in whatever order.

A call from one service to another is a span whose parent belongs to another service.
The parent often arrives after its child, sometimes days later, so the stream of children
is joined with the stream of parents without a limit on their delay. Every pair is found
once, in the batch that completes it, and is added to its own hour as a mergeable partial row.

The spans that wait for their other half are kept in a RocksDB state store, partitioned by
span. A micro-batch looks up only the ids that it brings, so its cost follows its own size
and not that of all earlier spans. The state grows by a few columns per span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.functions.timeutil import bucket_start
from tracelake.operators.traces import is_error, is_root
from tracelake.sources.tables import read_store
from tracelake.streaming.ingest import write_batch

EDGES = ("timestamp timestamp, parent_service string, child_service string, call_count bigint, "
         "error_count bigint, duration_sum decimal(38,0), duration_sketch binary")
KEYS = ["timestamp", "parent_service", "child_service"]
SPAN = ["trace_id", "span_id"]
SKETCH_K = 800
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def calls_between_services(spans: DataFrame) -> DataFrame:
    """Each span with a parent in another service, for stored or streamed ``spans``.

    A parent that is resent adds nothing; a child that is resent counts again.
    """
    parents = spans.select(*SPAN, F.col("service_name").alias("parent_service")).dropDuplicates(SPAN)
    children = spans.where(~is_root()).select(
        "trace_id", F.col("parent_span_id").alias("span_id"), bucket_start("timestamp", "1 hour").alias("timestamp"),
        F.col("service_name").alias("child_service"), "duration_ns", F.coalesce(is_error(), F.lit(False)).alias("failed"))
    return children.join(parents, SPAN).where(~F.col("parent_service").eqNullSafe(F.col("child_service")))


def start_dependencies(spans: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the dependency table under ``root`` current from a stream of spans."""

    def process(calls: DataFrame, batch_id: int) -> None:
        edges = calls.groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias("call_count"), F.count_if("failed").alias("error_count"),
            F.sum(F.col("duration_ns").cast("decimal(38,0)")).alias("duration_sum"),
            F.kll_sketch_agg_bigint("duration_ns", F.lit(SKETCH_K)).alias("duration_sketch"))
        write_batch(edges, f"{root}/service_dependencies_1h", batch_id, "timestamp", granularity="month")

    conf = spans.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return (calls_between_services(spans).writeStream.foreachBatch(process)
                .option("checkpointLocation", f"{root}/_checkpoints/dependencies")
                .trigger(**(trigger or {"availableNow": True})).queryName("service-dependencies").start())
    finally:
        conf.set(STATE_STORE, before)


def read_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """The table as readers see it: one row per hour and pair of services, with
    approximate percentiles (rank error well below 0.01)."""
    merged = read_store(spark, f"{root}/service_dependencies_1h", EDGES).groupBy(*KEYS).agg(
        F.sum("call_count").alias("call_count"), F.sum("error_count").alias("error_count"),
        F.sum("duration_sum").alias("duration_sum"), F.kll_merge_agg_bigint("duration_sketch").alias("sketch"))
    return merged.select(
        *KEYS, "call_count", "error_count", (F.col("duration_sum").cast("double") / F.col("call_count")).alias("avg_duration_ns"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("double").alias(name)
          for name, p in (("p95_duration_ns", 0.95), ("p99_duration_ns", 0.99))])
