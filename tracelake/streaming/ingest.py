"""Checkpointed ingest of export requests, OTLP/JSON lines and log files.

Every ingest is a Structured Streaming query. Each micro-batch is flattened
and validated once (cached for the batch), then its stored rows, rejects and
quarantined lines are written with :func:`write_batch`: partitioned by UTC
date, by stream and by batch id, with dynamic partition overwrite. A batch
replayed after a failure rewrites exactly its own partitions, so the stores
end up with the same rows as one uninterrupted run, and an empty batch writes
nothing. Several streams can share a store: each has its own checkpoint and id. The batch jobs are the same queries run with ``availableNow``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake import schemas
from tracelake.operators import flatten
from tracelake.sources import log_files, otlp_json
from tracelake.sources.tables import read_store
from tracelake.streaming import merged_files

BATCH_COLUMN = "batch"
WRITER_COLUMN = "writer"


def writer_of(batch: DataFrame) -> str:
    """Id of the stream a micro-batch belongs to. It lasts as long as the
    stream's checkpoint, so a new checkpoint never replaces older rows."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_batch(df: DataFrame, path: str, batch_id: int | Column, time_col: str | None = "timestamp",
                sort_cols: tuple[str, ...] = (), granularity: str = "day",
                writer: str | None = None) -> None:
    """Write one micro-batch's rows under ``date=<UTC day>/batch=<id>`` (or
    ``month=<first day>/batch=<id>``), replacing only those partitions. In a
    store that several streams share, ``writer`` keeps their batches apart. A
    column as ``batch_id`` numbers each row of a micro-batch stored in parts."""
    out = df
    parts = [BATCH_COLUMN]
    if time_col is not None:
        part = "date" if granularity == "day" else "month"
        value = F.to_date(F.col(time_col))
        out = out.withColumn(part, value if granularity == "day" else F.trunc(value, "month"))
        parts = [part, BATCH_COLUMN]
    out = out.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    if writer is not None:
        out = out.withColumn(WRITER_COLUMN, F.lit(writer))
        parts.insert(-1, WRITER_COLUMN)
    if sort_cols:
        out = out.sortWithinPartitions(*parts, *sort_cols)
    files = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("compression", "zstd"))
    if "trace_id" in df.columns:
        # point lookups by trace id skip row groups through a Bloom filter
        files = files.option("parquet.bloom.filter.enabled#trace_id", "true")
    files.partitionBy(*parts).parquet(path)


def read_ingested(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows of a store written by :func:`write_batch`, in its fixed schema, each
    once, whether upkeep has merged its files or not."""
    state = merged_files.read_state(spark, path)
    df = read_store(spark, path, ddl + ", date date, writer string, batch bigint")
    return df.where(merged_files.is_current(state)).select(*schemas.column_names(ddl))


@dataclass
class IngestPaths:
    """Where one ingest job keeps its outputs and its stream checkpoint.

    Streams of the same kind that share ``root`` need different names in ``stream``.
    """
    root: str
    stream: str = ""

    def store(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, kind: str) -> str:
        return self.store(f"_checkpoints/{kind}{self.stream and '-'}{self.stream}")


SIGNALS = {
    # signal: (explode function, store name, store schema, reject schema, sort key)
    "traces": (flatten.exploded_spans, "spans", schemas.SPANS_DDL, schemas.SPAN_REJECTS_DDL,
               ("trace_id", "span_id", "timestamp")),
    "logs": (flatten.exploded_logs, "log_records", schemas.LOGS_DDL, schemas.LOG_REJECTS_DDL,
             ("timestamp", "severity_number", "service_name")),
    "metrics": (lambda env, ids="bytes": flatten.exploded_metric_points(env), "metric_points",
                schemas.METRICS_DDL, schemas.METRIC_REJECTS_DDL,
                ("timestamp", "metric_name", "service_name")),
}


def spread(batch: DataFrame, parts: int = 1) -> DataFrame:
    """Spread a micro-batch over all cores when it arrives in fewer
    partitions (a few large request files): flattening is CPU-bound per
    record, and requests are independent, so a round-robin shuffle of the
    raw requests buys full parallelism for the explode. Of a batch cut into
    ``parts``, every task gets requests of one part only, so that a part is
    stored in few files."""
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    if parts > 1:
        tasks = parts
        while tasks < 2 * parallelism:
            tasks *= 2
        return batch.repartitionById(tasks, part_of(tasks).cast("int"))
    if batch.rdd.getNumPartitions() < parallelism:
        return batch.repartition(parallelism)
    return batch


def _store_signal_batch(exploded: DataFrame, signal: str, paths: IngestPaths,
                        batch_id: int | Column, writer: str) -> None:
    _, store, ddl, reject_ddl, sort_cols = SIGNALS[signal]
    number = F.lit(batch_id).alias(BATCH_COLUMN)
    stored = exploded.where(F.col("reason").isNull()).select(*schemas.column_names(ddl), number)
    rejects = exploded.where(F.col("reason").isNotNull()) \
        .select(*schemas.column_names(reject_ddl), number)
    write_batch(stored, paths.store(store), F.col(BATCH_COLUMN), "timestamp", sort_cols,
                writer=writer)
    write_batch(rejects, paths.store(f"{store}_rejects"), F.col(BATCH_COLUMN), None, writer=writer)


def _run(query_df: DataFrame, process, paths: IngestPaths, trigger: dict | None,
         name: str) -> StreamingQuery:
    merged_files.mark_store(query_df.sparkSession, paths.root)
    writer = (query_df.writeStream.foreachBatch(process)
              .option("checkpointLocation", paths.checkpoint(name))
              .queryName(f"{name}-{paths.stream}" if paths.stream else name))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


#: Bytes of landed files in one micro-batch. Every batch has a cost of its own, so batches
#: of single small files would fall behind the receivers.
BATCH_BYTES = 64 << 20


def file_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``source_path`` (or one file) as a stream. At most one
    limit of a micro-batch can be set; a larger file is a batch by itself."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    local = source_path[len("file:"):] if source_path.startswith("file:") else source_path
    if "://" not in local and os.path.isfile(local):
        # a single landed file: watch its folder, restricted to that file name
        folder, name = os.path.split(source_path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source_path)


INGEST_COUNTS = "signal string, transport string, hour timestamp, requests bigint, stored bigint, rejected bigint"


def _request_counts(requests: DataFrame, exploded: DataFrame, signal: str, number: Column) -> DataFrame:
    """Requests of a micro-batch per batch number, transport and hour of receipt, and what became of their records."""
    records = exploded.groupBy("request_id").agg(
        F.count_if(F.col("reason").isNull()).alias("stored"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    hour = F.date_trunc("HOUR", "received_at").alias("hour")
    return (requests.select("request_id", "transport", hour, number.alias(BATCH_COLUMN)).join(records, "request_id", "left")
            .groupBy(F.lit(signal).alias("signal"), "transport", "hour", BATCH_COLUMN)
            .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("stored"), F.lit(0)).alias("stored"),
                 F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected")))


def read_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """What the streams into ``root`` have received, stored and rejected so far; a
    repeated micro-batch has replaced its own counts."""
    counts = read_store(spark, IngestPaths(root).store("ingest_counts"), INGEST_COUNTS)
    totals = counts.groupBy("signal", "transport", "hour").agg(*[F.sum(c).alias(c) for c in ("requests", "stored", "rejected")])
    return totals.select("signal", "transport", "hour", "requests", (F.col("stored") + F.col("rejected")).alias("received"),
                         "stored", "rejected")


PART_BITS = 20


def part_of(parts: int) -> Column:
    """Part of a request out of ``parts``, by a hash of its id, so that a repeated batch is cut alike."""
    return F.pmod(F.xxhash64("request_id"), F.lit(parts))


def count_parts(batch: DataFrame, max_requests: int) -> int:
    """The least power of two of parts that hold at most ``max_requests`` each.

    Requests with the same id share a part, whatever their number.
    """
    parts = 1
    total, ids = batch.agg(F.count(F.lit(1)), F.count_distinct("request_id")).first()
    while parts < ids and total > max_requests and parts < 1 << PART_BITS:
        parts *= 2
        if total <= parts * max_requests and \
                batch.groupBy(part_of(parts)).count().agg(F.max("count")).first()[0] <= max_requests:
            break
    return parts


def request_parts(batch: DataFrame, max_requests: int | None) -> list[tuple[int, DataFrame]]:
    """The parts in which a micro-batch is stored, with their numbers, to look into or repeat a single one."""
    if max_requests is None:
        return [(0, batch)]
    parts = count_parts(batch, max_requests)
    return [(i, batch.where(part_of(parts) == i)) for i in range(parts)]


def start_export_ingest(requests: DataFrame, signal: str, paths: IngestPaths,
                        trigger: dict | None = None, max_requests: int | None = None,
                        keep_counts: bool = False) -> StreamingQuery:
    """Continuously flatten, validate and store export requests of one signal, and with
    ``keep_counts`` what :func:`read_ingest_counts` reads.

    A micro-batch ends with ``trigger``; one that has gathered more than
    ``max_requests`` is stored in parts, each with a batch number of its own. Keep the
    parameter set, or unset, for the life of a checkpoint.
    """
    explode = SIGNALS[signal][0]
    # received requests per micro-batch show up in the query's progress
    requests = requests.observe(f"received_{signal}", F.count(F.lit(1)).alias("requests"))

    def process(batch: DataFrame, batch_id: int) -> None:
        writer, parts, number = writer_of(batch), 1, F.lit(batch_id)
        if max_requests is not None:
            merged_files.mark_parts(batch.sparkSession, paths.root, writer)
            parts = count_parts(batch, max_requests)
            number = F.lit(batch_id << PART_BITS) + part_of(parts)
        # all parts are flattened and written in one pass over the batch
        exploded = explode(spread(batch, parts)).persist()
        try:
            if not exploded.isEmpty():
                _store_signal_batch(exploded, signal, paths, number, writer)
            if keep_counts:
                write_batch(_request_counts(batch, exploded, signal, number), paths.store("ingest_counts"),
                            F.col(BATCH_COLUMN), None, writer=writer)
        finally:
            exploded.unpersist()

    return _run(requests, process, paths, trigger, f"ingest-{signal}")


def ingest_exports(spark: SparkSession, source_path: str, signal: str, out_root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Store every export request under ``source_path`` not yet ingested
    (resumable through the checkpoint in ``out_root``); returns the store."""
    paths = IngestPaths(out_root)
    query = start_export_ingest(file_stream(spark, source_path, max_files_per_trigger),
                                signal, paths)
    query.awaitTermination()
    _, store, ddl, _, _ = SIGNALS[signal]
    return read_ingested(spark, paths.store(store), ddl)


def read_rejects(spark: SparkSession, out_root: str, signal: str) -> DataFrame:
    _, store, _, reject_ddl, _ = SIGNALS[signal]
    return read_ingested(spark, IngestPaths(out_root).store(f"{store}_rejects"), reject_ddl)


# ------------------------------------------------------------- OTLP/JSON

def start_json_ingest(lines: DataFrame, paths: IngestPaths,
                      trigger: dict | None = None) -> StreamingQuery:
    """Continuously parse (path, value) OTLP/JSON lines into all three stores,
    quarantining bad lines with their path and text."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = otlp_json.parse_lines(spread(batch)).persist()
        try:
            if parsed.isEmpty():
                return
            for signal in SIGNALS:
                exploded = SIGNALS[signal][0](otlp_json.envelopes(parsed, signal), ids="hex")
                _store_signal_batch(exploded, signal, paths, batch_id, writer_of(batch))
            write_batch(otlp_json.bad_lines(parsed), paths.store("bad_lines"), batch_id, None,
                        writer=writer_of(batch))
        finally:
            parsed.unpersist()

    return _run(lines, process, paths, trigger, "ingest-otlp-json")


def json_ingest_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Per signal: rows stored, records rejected and bad lines in its folder."""
    paths = IngestPaths(out_root)
    parts = []
    for signal, (_, store, ddl, reject_ddl, _) in SIGNALS.items():
        parts.append(read_ingested(spark, paths.store(store), ddl)
                     .select(F.lit(signal).alias("signal"), F.lit("stored").alias("kind")))
        parts.append(read_ingested(spark, paths.store(f"{store}_rejects"), reject_ddl)
                     .select(F.lit(signal).alias("signal"), F.lit("rejected").alias("kind")))
    bad = read_ingested(spark, paths.store("bad_lines"), "path string, value string")
    signal_of = F.lit(None).cast("string")
    for signal in SIGNALS:
        signal_of = F.when(F.col("path").contains(f"/{signal}/"), F.lit(signal)) \
            .otherwise(signal_of)
    parts.append(bad.select(signal_of.alias("signal"), F.lit("bad").alias("kind"))
                 .where(F.col("signal").isNotNull()))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    counted = rows.groupBy("signal").agg(
        F.count_if(F.col("kind") == "stored").alias("stored_rows"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_rows"),
        F.count_if(F.col("kind") == "bad").alias("bad_lines"))
    names = spark.createDataFrame([(s,) for s in SIGNALS], "signal string")
    return names.join(counted, "signal", "left").select(
        "signal", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                    for c in ("stored_rows", "rejected_rows", "bad_lines")])


# ----------------------------------------------------------- log files

def start_log_file_ingest(lines: DataFrame, paths: IngestPaths, json_fields: bool = True,
                          trigger: dict | None = None) -> StreamingQuery:
    """Continuously turn (path, offset, value, observed_at) lines into log rows."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = log_files.log_rows(batch, json_fields)
        write_batch(rows, paths.store("log_records"), batch_id, "timestamp",
                    ("path", "offset"), writer=writer_of(batch))

    return _run(lines, process, paths, trigger, "ingest-log-files")


def read_log_file_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return read_ingested(spark, IngestPaths(out_root).store("log_records"),
                         log_files.LOG_FILE_ROWS_DDL)
