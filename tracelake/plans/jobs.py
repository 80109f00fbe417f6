"""Ready-to-run jobs: each takes a session and the folder holding the stored
tables, reads what it needs and returns the result DataFrame.

Dashboards are evaluated "as of" the newest stored row of the table they
read (one small aggregate), over a week-long window by default, so a job
always covers the whole of a week of telemetry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.timeutil import to_utc
from tracelake.operators import (audits, logs as log_ops, metrics as metric_ops, search,
                                 service_dashboards, span_stats, storage, timeseries, traces)
from tracelake.operators import flatten
from tracelake.sources import log_files, otlp_json
from tracelake.sources.tables import read_store, read_table, register_views, table_path
from tracelake.session import ensure_utc, scratch_path
from tracelake import schemas
from tracelake.operators import export
from tracelake.plans import adhoc, compaction, incidents, retention, store_sizes as sizes, tables
from tracelake.plans.store import OwnedStore
from tracelake.streaming import dependencies, ingest, live, rollups, upkeep

WEEK = dt.timedelta(days=7)
HOUR = dt.timedelta(hours=1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def latest_time(df: DataFrame, column: str = "timestamp") -> dt.datetime:
    """Newest value of a time column (the instant a dashboard is evaluated at).

    On a date-partitioned store only the newest partition is read for it.
    """
    if "date" in df.columns:
        newest = df.agg(F.max("date")).first()[0]
        if newest is not None:
            df = df.where(F.col("date") == F.lit(newest))
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return to_utc(value) if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _materialize(spark, df: DataFrame, table: str, granularity: str = "month") -> DataFrame:
    """Write a rollup table (partitioned by month, the trace index by day)
    and return it as stored."""
    ddl, time_col, sort_cols = schemas.STORES[table]
    return tables.materialize(spark, df.select(*schemas.column_names(ddl)),
                              _out(spark, table), ddl, time_col, granularity, sort_cols)


def busiest(df: DataFrame, column: str) -> str:
    """The most frequent value of a column (ties by value): the default
    subject of single-entity views such as one trace or one service."""
    row = (df.groupBy(column).count().orderBy(F.desc("count"), F.asc(column)).first())
    return row[0] if row else ""


# ------------------------------------------------------------- span views

def service_stats(spark, root, now=None, lookback=HOUR):
    spans = _t(spark, root, "spans")
    return span_stats.service_stats(spans, now or latest_time(spans), lookback)


def service_stats_approx(spark, root, now=None, lookback=HOUR):
    spans = _t(spark, root, "spans")
    return span_stats.service_stats_approx(spans, now or latest_time(spans), lookback)


def top_services(spark, root, now=None, lookback=HOUR, k=10):
    spans = _t(spark, root, "spans")
    return span_stats.top_services(spans, now or latest_time(spans), lookback, k)


def ingest_rate(spark, root, now=None, lookback=HOUR):
    spans = _t(spark, root, "spans")
    return span_stats.ingest_rate(spans, now or latest_time(spans), lookback)


def error_rate(spark, root, now=None, lookback=HOUR):
    spans = _t(spark, root, "spans")
    return span_stats.error_rate(spans, now or latest_time(spans), lookback)


def route_rate_1m(spark, root):
    return span_stats.route_rate_1m(_t(spark, root, "spans"))


def duration_histogram(spark, root):
    return span_stats.duration_histogram(_t(spark, root, "spans"))


def span_stats_hourly(spark, root):
    return _materialize(spark, span_stats.span_stats_hourly(_t(spark, root, "spans")),
                        "span_stats_1h")


def span_stats_hourly_sketch(spark, root):
    """Store mergeable sketches per hour and operation, and read the statistics from them."""
    partials = _materialize(spark, span_stats.span_stats_sketch_partials(_t(spark, root, "spans")), "span_sketches_1h")
    return span_stats.merge_span_stats_sketches(partials).drop("duration_sketch")


def get_trace(spark, root, trace_id=None, limit=100):
    spans = _t(spark, root, "spans")
    return search.get_trace(spans, trace_id if trace_id is not None else busiest(spans, "trace_id"),
                            limit)


def search_spans(spark, root, min_duration=1_000_000, max_duration=1_000_000_000, limit=100):
    spans = _t(spark, root, "spans")
    end = latest_time(spans)
    return search.search_spans(spans, start_time=end - WEEK, end_time=end,
                               min_duration=min_duration, max_duration=max_duration,
                               limit=limit)


def search_spans_by_name_status(spark, root, status_code="error", limit=100):
    spans = _t(spark, root, "spans")
    return search.search_spans(spans, span_name=busiest(spans, "span_name"),
                               status_code=status_code, limit=limit)


def search_logs(spark, root, severity="ERROR", limit=100):
    logs = _t(spark, root, "log_records")
    end = latest_time(logs)
    return search.search_logs(logs, end - WEEK, end, severity=severity, limit=limit)


def search_logs_text(spark, root, search_text="timeout", literal=False, limit=100):
    logs = _t(spark, root, "log_records")
    end = latest_time(logs)
    return search.search_logs(logs, end - WEEK, end, search_text=search_text,
                              literal=literal, limit=limit)


def search_logs_attributes(spark, root, filters=None, limit=100):
    logs = _t(spark, root, "log_records")
    end = latest_time(logs)
    if filters is None:
        key = busiest(logs.select(F.explode(F.map_keys("attributes")).alias("k")), "k")
        value = busiest(logs.select(F.try_element_at("attributes", F.lit(key)).alias("v"))
                        .where(F.col("v").isNotNull()), "v")
        filters = {key: value}
    return search.search_logs(logs, end - WEEK, end, filters=filters, limit=limit)


def correlate_logs(spark, root, on="trace"):
    spans = _t(spark, root, "spans")
    failed = spans.where(F.col("status_code") == "error")
    return search.correlate_logs(_t(spark, root, "log_records"), failed, on)


# ------------------------------------------------------------ trace views

def trace_index(spark, root):
    return _materialize(spark, traces.trace_index(_t(spark, root, "spans")), "trace_index",
                        "day")


def merge_trace_index(spark, root):
    return traces.merge_trace_index(_t(spark, root, "spans"))


def slowest_traces(spark, root, k=20):
    spans = _t(spark, root, "spans")
    end = latest_time(spans)
    return traces.slowest_traces(spans, end - WEEK, end, k)


def error_traces_with_logs(spark, root):
    spans = _t(spark, root, "spans")
    end = latest_time(spans)
    return traces.error_traces_with_logs(spans, _t(spark, root, "log_records"), end - WEEK, end)


def service_dependencies_hourly(spark, root):
    return _materialize(spark, traces.service_dependencies_hourly(_t(spark, root, "spans")),
                        "service_dependencies_1h")


def service_map(spark, root):
    spans = _t(spark, root, "spans")
    end = latest_time(spans)
    return traces.service_map(spans, end - WEEK, end)


def span_events_flat(spark, root):
    return traces.span_events_flat(_t(spark, root, "spans"))


def span_links_flat(spark, root):
    return traces.span_links_flat(_t(spark, root, "spans"))


def dedupe_spans(spark, root):
    return traces.dedupe_spans(_t(spark, root, "spans"))


def trace_tree_depth(spark, root):
    return traces.trace_tree_depth(_t(spark, root, "spans"))


def sample_traces(spark, root, ratio=0.1):
    return traces.sample_traces(_t(spark, root, "spans"), ratio)


def sample_rows(spark, root, fraction=0.1, seed=42):
    return traces.sample_rows(_t(spark, root, "spans"), fraction, seed)


def approx_span_counts(spark, root, fraction=0.1, seed=42):
    return traces.approx_span_counts(_t(spark, root, "spans"), fraction, seed)


def request_flows(spark, root):
    return traces.request_flows(_t(spark, root, "spans"))


# ----------------------------------------------------------- metric views

def metrics_rollup_5m(spark, root):
    return _materialize(spark, metric_ops.rollup_metrics(_t(spark, root, "metric_points"),
                                                         "5 minutes"), "metrics_5m")


def metrics_rollup_1h(spark, root):
    return _materialize(spark, metric_ops.rollup_metrics(_t(spark, root, "metric_points"),
                                                         "1 hour"), "metrics_1h")


def merge_rollup_partials(spark, root, batch_rows=10000):
    return metric_ops.merge_rollup_partials(_t(spark, root, "metric_points"), batch_rows)


def _metric_range(metrics: DataFrame):
    end = latest_time(metrics)
    return end - WEEK, end


def query_metrics_raw(spark, root, metric_name=None, aggregation="avg"):
    m = _t(spark, root, "metric_points")
    start, end = _metric_range(m)
    return metric_ops.query_metrics_raw(m, metric_name or busiest(m, "metric_name"), start, end,
                                        aggregation=aggregation)


def _query_stored_tier(spark, root, table, metric_name, aggregation, stored):
    """Answer from the rollup table at ``stored``, which outlives the raw
    points; without one, the table is first written from them."""
    if stored:
        subject = tier = tables.read_table_back(spark, stored, schemas.STORES[table][0])
    else:
        subject = _t(spark, root, "metric_points")
        width = {"metrics_5m": "5 minutes", "metrics_1h": "1 hour"}[table]
        tier = _materialize(spark, metric_ops.rollup_metrics(subject, width), table)
    start, end = _metric_range(subject)
    return metric_ops.query_rollup_tier(tier, metric_name or busiest(subject, "metric_name"),
                                        start, end, aggregation=aggregation)


def query_metrics_5m(spark, root, metric_name=None, aggregation="avg", stored=None):
    return _query_stored_tier(spark, root, "metrics_5m", metric_name, aggregation, stored)


def query_metrics_1h(spark, root, metric_name=None, aggregation="avg", stored=None):
    return _query_stored_tier(spark, root, "metrics_1h", metric_name, aggregation, stored)


def query_metrics_tiered(spark, root, metric_name=None, now=None, aggregation="avg"):
    start, end = _metric_range(_t(spark, root, "metric_points"))
    tier = metric_ops.choose_tier(start, now or end + dt.timedelta(days=40))
    if tier == "raw":
        return query_metrics_raw(spark, root, metric_name, aggregation)
    return _query_stored_tier(spark, root, f"metrics_{tier}", metric_name, aggregation, None)


def query_metrics_grouped(spark, root, metric_name=None, group_by="route", filters=None):
    m = _t(spark, root, "metric_points")
    start, end = _metric_range(m)
    return metric_ops.query_metrics_grouped(m, metric_name or busiest(m, "metric_name"),
                                            start, end, aggregation="sum", step="1 hour",
                                            group_by=group_by, filters=filters)


def _counter_name(m: DataFrame) -> str:
    return busiest(m.where(F.col("metric_type") == "counter"), "metric_name")


def _histogram_name(m: DataFrame) -> str:
    return busiest(m.where(F.col("metric_type") == "histogram"), "metric_name")


def counter_rate(spark, root, metric_name=None, step="5 minutes", range_="5 minutes",
                 filters=None):
    m = _t(spark, root, "metric_points")
    start, end = _metric_range(m)
    return timeseries.counter_rate(m, metric_name or _counter_name(m), start, end, step, range_,
                                   filters)


def histogram_quantile(spark, root, metric_name=None, q=0.95):
    m = _t(spark, root, "metric_points")
    return timeseries.histogram_quantile(m, metric_name or _histogram_name(m), q)


def latency_quantile_over_rate(spark, root, metric_name=None, q=0.95, step="5 minutes",
                               range_="5 minutes"):
    m = _t(spark, root, "metric_points")
    start, end = _metric_range(m)
    return timeseries.latency_quantile_over_rate(m, metric_name or _histogram_name(m), q,
                                                 start, end, step, range_)


def gauge_at(spark, root, metric_name=None, step="1 minute", capacity=None):
    m = _t(spark, root, "metric_points")
    name = metric_name or busiest(m.where(F.col("metric_type") == "gauge"), "metric_name")
    return timeseries.gauge_at(m, name, step, capacity)


def success_rate(spark, root, step="5 minutes", range_="5 minutes", fill_zero=False):
    m = _t(spark, root, "metric_points")
    start, end = _metric_range(m)
    return timeseries.success_rate(m, start, end, step, range_, fill_zero=fill_zero)


# -------------------------------------------------------------- log views

def log_errors_hourly(spark, root):
    return _materialize(spark, log_ops.log_errors_hourly(_t(spark, root, "log_records")),
                        "log_errors_1h")


def upsert_resource_attributes(spark, root, values=None):
    values = values if values is not None else {"owner": "team-a", "host.name": "gw.example"}
    return log_ops.upsert_resource_attributes(_t(spark, root, "log_records"), values)


# ------------------------------------------------------- store and op log

def storage_by_table(spark, root, database="telemetry"):
    return storage.storage_by_table(_t(spark, root, "store_parts"), database)


def storage_by_partition(spark, root, database="telemetry", table="spans"):
    return storage.storage_by_partition(_t(spark, root, "store_parts"), database, table)


def compression_ratio(spark, root, database="telemetry"):
    return storage.compression_ratio(_t(spark, root, "store_parts"), database)


def slow_queries(spark, root, min_ms=1000, k=10):
    return storage.slow_queries(_t(spark, root, "query_log"), min_ms, k)


def slow_inserts(spark, root, prefix="INSERT", k=10):
    return storage.slow_inserts(_t(spark, root, "query_log"), prefix, k)


# ------------------------------------------------------------- flattening

def flatten_traces(spark, root):
    return flatten.flatten_traces(_t(spark, root, "trace_exports"))


def flatten_logs(spark, root):
    return flatten.flatten_logs(_t(spark, root, "log_exports"))


def flatten_metrics(spark, root):
    return flatten.flatten_metrics(_t(spark, root, "metric_exports"))


def _rejects(spark, df, name, ddl):
    path = _out(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return read_store(spark, path, ddl)


def split_invalid_spans(spark, root):
    return _rejects(spark, flatten.split_invalid_spans(_t(spark, root, "trace_exports")),
                    "span_rejects", schemas.SPAN_REJECTS_DDL)


def split_invalid_logs(spark, root):
    return _rejects(spark, flatten.split_invalid_logs(_t(spark, root, "log_exports")),
                    "log_rejects", schemas.LOG_REJECTS_DDL)


def split_invalid_metrics(spark, root):
    return _rejects(spark, flatten.split_invalid_metrics(_t(spark, root, "metric_exports")),
                    "metric_rejects", schemas.METRIC_REJECTS_DDL)


def received_counts(spark, root):
    return flatten.received_counts(_t(spark, root, "trace_exports"),
                                   _t(spark, root, "log_exports"),
                                   _t(spark, root, "metric_exports"))


# ---------------------------------------------------------------- ingest

def _out(spark: SparkSession, purpose: str) -> str:
    return scratch_path(spark, purpose)


def _ingest(spark, root, table, signal, restarts: int = 0, trigger=None,
            max_bytes_per_trigger=None, destination=None, max_requests=None, keep_counts=False):
    """Ingest into the lasting store under ``destination``, where a later call
    adds only what is new; without one, into a store of its own."""
    out = destination or _out(spark, f"ingest-{signal}")
    source = table_path(root, table)
    for _ in range(restarts + 1):
        query = ingest.start_export_ingest(
            ingest.file_stream(spark, source, max_bytes_per_trigger=max_bytes_per_trigger), signal,
            ingest.IngestPaths(out), trigger, max_requests, keep_counts)
        _finish(query, trigger)
    _, store, ddl, _, _ = ingest.SIGNALS[signal]
    return ingest.read_ingested(spark, ingest.IngestPaths(out).store(store), ddl)


def _finish(query, trigger) -> None:
    """Run a started stream until it has consumed what has landed, then stop
    it (a later start resumes from its checkpoint)."""
    if trigger is None:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()


def ingest_trace_exports(spark, root, destination=None):
    return _ingest(spark, root, "trace_exports", "traces", destination=destination)


def ingest_log_exports(spark, root, destination=None):
    return _ingest(spark, root, "log_exports", "logs", destination=destination)


def ingest_metric_exports(spark, root, destination=None):
    return _ingest(spark, root, "metric_exports", "metrics", destination=destination)


STREAM_TRIGGER = {"processingTime": "10 seconds"}
STREAM_REQUESTS = 10_000


def stream_ingest_traces(spark, root, restarts=1, trigger=STREAM_TRIGGER, destination=None,
                         max_requests=STREAM_REQUESTS):
    return _ingest(spark, root, "trace_exports", "traces", restarts, trigger, ingest.BATCH_BYTES, destination,
                   max_requests)


def stream_ingest_logs(spark, root, restarts=1, trigger=STREAM_TRIGGER, destination=None,
                         max_requests=STREAM_REQUESTS):
    return _ingest(spark, root, "log_exports", "logs", restarts, trigger, ingest.BATCH_BYTES, destination,
                   max_requests)


def stream_ingest_metrics(spark, root, restarts=1, trigger=STREAM_TRIGGER, destination=None,
                         max_requests=STREAM_REQUESTS):
    return _ingest(spark, root, "metric_exports", "metrics", restarts, trigger, ingest.BATCH_BYTES, destination,
                   max_requests)


def _json_lines_stream(spark, root):
    return ingest.file_stream(spark, table_path(root, "otlp_json_lines"))


def ingest_otlp_json_files(spark, root, destination=None):
    out = destination or _out(spark, "ingest-otlp-json")
    query = ingest.start_json_ingest(_json_lines_stream(spark, root), ingest.IngestPaths(out))
    _finish(query, None)
    return ingest.json_ingest_summary(spark, out)


def stream_ingest_otlp_json(spark, root, restarts=1):
    out = _out(spark, "stream-otlp-json")
    for _ in range(restarts + 1):
        query = ingest.start_json_ingest(_json_lines_stream(spark, root),
                                         ingest.IngestPaths(out), STREAM_TRIGGER)
        _finish(query, STREAM_TRIGGER)
    return ingest.json_ingest_summary(spark, out)


def parse_otlp_json_spans(spark, root):
    parsed = otlp_json.parse_lines(_t(spark, root, "otlp_json_lines"))
    return flatten.flatten_traces(otlp_json.envelopes(parsed, "traces"), ids="hex")


def _log_files(spark, root, json_fields, restarts, trigger):
    out = _out(spark, "ingest-log-files")
    for _ in range(restarts + 1):
        query = ingest.start_log_file_ingest(
            ingest.file_stream(spark, table_path(root, "app_log_lines")),
            ingest.IngestPaths(out), json_fields, trigger)
        _finish(query, trigger)
    return ingest.read_log_file_rows(spark, out).select(*log_files.RESULT_COLUMNS)


def ingest_log_files(spark, root, json_fields=True):
    return _log_files(spark, root, json_fields, 0, None)


def stream_ingest_log_files(spark, root, restarts=1):
    return _log_files(spark, root, True, restarts, STREAM_TRIGGER)


# ------------------------------------------------------------ live windows

def _live(spark, root, table, op, delay="10 minutes"):
    out = _out(spark, f"live-{op}")
    stream = ingest.file_stream(spark, table_path(root, table))
    query = live.start_live(stream, op, f"{out}/windows", f"{out}/_checkpoint", delay)
    _finish(query, None)
    schema = live.LIVE[op][0](stream, delay).schema
    return live.read_live(spark, f"{out}/windows", op, schema)


def live_ingest_rate(spark, root):
    return _live(spark, root, "spans", "ingest_rate")


def live_error_rate(spark, root):
    return _live(spark, root, "spans", "error_rate")


def live_route_rate(spark, root):
    return _live(spark, root, "spans", "route_rate")


def live_metrics_5m(spark, root):
    return _live(spark, root, "metric_points", "metrics_5m")


def stream_maintain_rollups(spark, root, restarts=1):
    """Stream the three stores through rollup maintenance, one file per
    micro-batch, run to the end of the landed data and started again from
    the checkpoints; then read the merged five-minute tier."""
    out = _out(spark, "rollups")
    streams = {name: table_path(root, name)
               for name in ("metric_points", "spans", "log_records")}
    for _ in range(restarts + 1):
        queries = [
            rollups.start_metric_rollups(
                ingest.file_stream(spark, streams["metric_points"], 1), out,
                None),
            rollups.start_span_rollups(
                ingest.file_stream(spark, streams["spans"], 1), out, None),
            rollups.start_log_rollups(
                ingest.file_stream(spark, streams["log_records"], 1), out,
                None),
        ]
        for query in queries:
            _finish(query, None)
    merged = rollups.read_metric_rollup(spark, out, "5m")
    if merged is None:
        return spark.createDataFrame([], schemas.struct_of(schemas.METRICS_ROLLUP_DDL))
    return merged


def stream_ingest_counts(spark, root, restarts=1, destination=None, max_requests=STREAM_REQUESTS):
    """Ingest all three signals as streams and count, per hour and transport, what they
    received, stored and rejected."""
    out = destination or _out(spark, "counted-ingest")
    for table, signal in (("trace_exports", "traces"), ("log_exports", "logs"), ("metric_exports", "metrics")):
        _ingest(spark, root, table, signal, restarts, None, ingest.BATCH_BYTES, out, max_requests, keep_counts=True)
    ensure_utc(spark)
    return ingest.read_ingest_counts(spark, out)


def stream_service_dependencies(spark, root, restarts=1, destination=None):
    """Keep the hourly dependency table current from the stream of spans, stopped and
    started again from its checkpoint; return it as readers see it."""
    ensure_utc(spark)
    out = destination or _out(spark, "dependencies")
    for _ in range(restarts + 1):
        spans = ingest.file_stream(spark, table_path(root, "spans"), max_bytes_per_trigger=ingest.BATCH_BYTES)
        _finish(dependencies.start_dependencies(spans, out), None)
    return dependencies.read_dependencies(spark, out)


# ------------------------------------------------------- export and upkeep

def export_otlp_json(spark, root, max_spans=1000):
    return export.write_otlp_json(spark, _t(spark, root, "spans"),
                                  _out(spark, "otlp-json-export"), max_spans)


def _owned_stores(spark, root) -> dict:
    """Copies of the stores and their rollups, written by this run."""
    base = _out(spark, "stores")
    spans = _t(spark, root, "spans")
    logs = _t(spark, root, "log_records")
    metrics = _t(spark, root, "metric_points")
    layout = {
        "spans": (spans, schemas.SPANS_DDL, "timestamp", "day"),
        "log_records": (logs, schemas.LOGS_DDL, "timestamp", "day"),
        "metric_points": (metrics, schemas.METRICS_DDL, "timestamp", "day"),
        "trace_index": (traces.trace_index(spans), schemas.TRACE_INDEX_DDL, "min_timestamp",
                        "day"),
        "metrics_5m": (metric_ops.rollup_metrics(metrics, "5 minutes"),
                       schemas.METRICS_ROLLUP_DDL, "timestamp", "month"),
        "metrics_1h": (metric_ops.rollup_metrics(metrics, "1 hour"),
                       schemas.METRICS_ROLLUP_DDL, "timestamp", "month"),
        "log_errors_1h": (log_ops.log_errors_hourly(logs), schemas.LOG_ERRORS_DDL,
                          "timestamp", "month"),
        "span_stats_1h": (span_stats.span_stats_hourly(spans), schemas.SPAN_STATS_DDL,
                          "timestamp", "month"),
        "service_dependencies_1h": (traces.service_dependencies_hourly(spans),
                                    schemas.DEPENDENCIES_DDL, "timestamp", "month"),
    }
    stores = {}
    for name, (df, ddl, time_col, granularity) in layout.items():
        store = OwnedStore(spark, f"{base}/{name}", ddl, time_col, granularity,
                           schemas.STORES[name][2])
        store.write(df.select(*schemas.column_names(ddl)))
        stores[name] = store
    return stores


def apply_retention(spark, root, now=None, ttls=None):
    """Expire copies of every store and rollup, with ``now`` by default set so
    that the oldest days of the stored week are past the 30-day limit and the
    cut falls inside one day."""
    stores = _owned_stores(spark, root)
    spans = stores["spans"].read()
    if now is None:
        first = to_utc(spans.agg(F.min("timestamp")).first()[0])
        now = first + dt.timedelta(days=30, hours=84)
    retention.apply_retention_all(stores, now, ttls)
    return stores["spans"].read()


def compact_partition(spark, root, date=None, files=4, table="spans"):
    """Write a table as many small files (for a rollup: partial rows from two
    separate batches), then compact one partition: a day of spans, or a
    month of a metric rollup with its partials merged into one row per key."""
    if table in ("metrics_5m", "metrics_1h"):
        metrics = _t(spark, root, "metric_points")
        width = "5 minutes" if table == "metrics_5m" else "1 hour"
        batches = metrics.randomSplit([0.5, 0.5], seed=17)
        partials = metric_ops.rollup_metrics(batches[0], width).unionByName(
            metric_ops.rollup_metrics(batches[1], width))
        store = OwnedStore(spark, _out(spark, "compact") + f"/{table}",
                           schemas.METRICS_ROLLUP_DDL, "timestamp", "month",
                           schemas.STORES[table][2])
        store.write(partials.repartition(16))
        month = date or max(store.written)
        return compaction.compact_partition(store, month, files, metric_ops.merge_rollups)
    if table != "spans":
        raise ValueError("table must be spans, metrics_5m or metrics_1h")
    spans = _t(spark, root, "spans")
    store = OwnedStore(spark, _out(spark, "compact") + "/spans", schemas.SPANS_DDL,
                       "timestamp", "day", schemas.STORES["spans"][2])
    store.write(spans.repartition(16))
    day = date or busiest(spans.select(F.to_date("timestamp").cast("string").alias("d")), "d")
    return compaction.compact_partition(store, day, files)


def adhoc_sql(spark, root, query=None, args=None):
    """Register the stores and rollups as views and run a parameterised query."""
    tables = adhoc.register_store_views(spark, root)
    if query is None:
        end = latest_time(tables["spans"])
        query = adhoc.EXAMPLE_QUERY
        args = {"start": end - WEEK, "min_calls": 1}
    return spark.sql(query, args=args or {})


# ------------------------------------------------------- further views

def log_volume_hourly(spark, root):
    return log_ops.log_volume_hourly(_t(spark, root, "log_records"))


def span_self_time(spark, root):
    return traces.span_self_time(_t(spark, root, "spans"))


def critical_path(spark, root):
    return traces.critical_path(_t(spark, root, "spans"))


def span_attribute_cardinality(spark, root):
    return traces.span_attribute_cardinality(_t(spark, root, "spans"))


def slow_trace_breakdown(spark, root, k=20):
    spans = _t(spark, root, "spans")
    end = latest_time(spans)
    return traces.slow_trace_breakdown(spans, end - WEEK, end, k)


def log_pattern_counts(spark, root):
    return log_ops.log_pattern_counts(_t(spark, root, "log_records"))


def metric_series_cardinality(spark, root):
    return metric_ops.metric_series_cardinality(_t(spark, root, "metric_points"))


def error_burst_windows(spark, root, threshold_pct=5.0, min_minutes=2):
    return span_stats.error_burst_windows(_t(spark, root, "spans"), threshold_pct, min_minutes)


# -------------------------------------------------------------- audits

RELEASE = dt.datetime(2025, 3, 8, tzinfo=dt.timezone.utc)


def lost_span_audit(spark, root):
    return audits.lost_span_audit(_t(spark, root, "spans"), _t(spark, root, "log_records"))


def operation_regressions(spark, root, release=RELEASE):
    return audits.operation_regressions(_t(spark, root, "spans"), release)


def dependency_changes(spark, root, split=RELEASE):
    """Write the hourly dependency table, make it readable by name in SQL and
    compare its two periods."""
    register_views(spark, {"service_dependencies_1h": service_dependencies_hourly(spark, root)})
    return audits.dependency_changes(spark.table("service_dependencies_1h"), split)


def trace_size_outliers(spark, root, factor=3.0):
    return audits.trace_size_outliers(_t(spark, root, "spans"), factor)


def metric_anomalies(spark, root, now=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), k=3.0):
    """Store the points and their hourly rollup, expire what is too old at
    ``now`` and judge the gauges by the hours that are left."""
    base = _out(spark, "anomalies")
    points = _t(spark, root, "metric_points")
    stores = {
        "metric_points": (points, schemas.METRICS_DDL, "day"),
        "metrics_1h": (metric_ops.rollup_metrics(points, "1 hour"), schemas.METRICS_ROLLUP_DDL, "month"),
    }
    for name, (rows, ddl, granularity) in stores.items():
        stores[name] = OwnedStore(spark, f"{base}/{name}", ddl, "timestamp", granularity, schemas.STORES[name][2])
        stores[name].write(rows.select(*schemas.column_names(ddl)))
    retention.apply_retention_all(stores, now)
    return audits.metric_anomalies(stores["metrics_1h"].read(), k)


def shared_store_ingest(spark, root, receivers=("grpc", "http"), destination=None, runs=2, max_requests=None):
    """One receiver per transport appends all three signals to one store, all at
    the same time; every further run adds only what is new. Returns the stored
    rows per signal, UTC date and service."""
    out = destination or _out(spark, "shared-store")
    sources = {"traces": "trace_exports", "logs": "log_exports", "metrics": "metric_exports"}
    ensure_utc(spark)
    for _ in range(runs):
        queries = [ingest.start_export_ingest(
            ingest.file_stream(spark, table_path(root, table)).where(F.col("transport") == receiver),
            signal, ingest.IngestPaths(out, receiver), max_requests=max_requests)
            for receiver in receivers for signal, table in sources.items()]
        for query in queries:
            _finish(query, None)
    counts = []
    for signal in sources:
        _, store, ddl, _, _ = ingest.SIGNALS[signal]
        rows = ingest.read_ingested(spark, ingest.IngestPaths(out).store(store), ddl)
        counts.append(rows.groupBy(F.lit(signal).alias("signal"), F.to_date("timestamp").alias("date"),
                                   F.coalesce("service_name", F.lit("")).alias("service_name"))
                      .agg(F.count(F.lit(1)).alias("stored_rows")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def _stored_and_expired(spark, tables: dict[str, DataFrame], now) -> dict[str, DataFrame]:
    """Store each table, expire it at ``now`` and return what is left."""
    base, left = _out(spark, "expired-stores"), {}
    for name, rows in tables.items():
        ddl, time_col, sort_cols = schemas.STORES[name]
        granularity = "month" if name.endswith(("_1h", "_5m")) else "day"
        store = OwnedStore(spark, f"{base}/{name}", ddl, time_col, granularity, sort_cols)
        store.write(rows.select(*schemas.column_names(ddl)))
        retention.apply_retention(store, now, retention.DEFAULT_TTLS[name])
        left[name] = store.read()
    return left


def operation_latency_report(spark, root, start=dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc),
                             end=dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc),
                             now=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)):
    """Latency and errors per operation over any hours, after the raw spans have expired."""
    spans = _t(spark, root, "spans")
    left = _stored_and_expired(spark, {"spans": spans, "span_sketches_1h": span_stats.span_stats_sketch_partials(spans)}, now)
    return span_stats.operation_latency(left["span_sketches_1h"], start, end)


#: Each hour from the finest rollup that still holds all of it.
METRIC_HISTORY = """
SELECT timestamp, '5m' AS resolution, * EXCEPT (timestamp) FROM metrics_5m
WHERE date_trunc('HOUR', timestamp) > :finest_from
UNION ALL
SELECT timestamp, '1h' AS resolution, * EXCEPT (timestamp) FROM metrics_1h
WHERE timestamp <= :finest_from
"""


def metric_history(spark, root, now=dt.datetime(2025, 6, 4, 12, tzinfo=dt.timezone.utc)):
    """The full history of every metric after expiry at ``now``. The stored rollups stay
    readable as ``metrics_5m`` and ``metrics_1h`` in ad-hoc SQL."""
    points = _t(spark, root, "metric_points")
    left = _stored_and_expired(spark, {"metric_points": points, "metrics_5m": metric_ops.rollup_metrics(points, "5 minutes"),
                                       "metrics_1h": metric_ops.rollup_metrics(points, "1 hour")}, now)
    register_views(spark, left)
    days = int(retention.DEFAULT_TTLS["metrics_5m"].split()[0])
    return spark.sql(METRIC_HISTORY, args={"finest_from": now - dt.timedelta(days=days)})


def incident_timeline(spark, root, start=dt.datetime(2025, 3, 5, 12, tzinfo=dt.timezone.utc),
                      end=dt.datetime(2025, 3, 6, 12, tzinfo=dt.timezone.utc), service_name=""):
    """Store spans by day with their trace index, and collect the traces that failed."""
    spans, path = _t(spark, root, "spans"), _out(spark, "spans-by-day")
    ddl, time_col, sort_cols = schemas.STORES["spans"]
    tables.write_table(spans.select(*schemas.column_names(ddl)), path, time_col, "day", sort_cols)
    stored = read_store(spark, path, f"{ddl}, date date")
    index = _materialize(spark, traces.trace_index(stored), "trace_index", "day")
    return incidents.incident_timeline(stored, _t(spark, root, "log_records"), index, start, end, service_name)


def store_sizes(spark, root):
    """Write all stores and rollups and report the size of every partition."""
    shown = {"log_records": "logs", "metric_points": "metrics"}
    return sizes.partition_sizes(spark, {shown.get(name, name): store.read() for name, store in _owned_stores(spark, root).items()})


def store_upkeep(spark, root, now=dt.datetime(2025, 4, 5, 12, tzinfo=dt.timezone.utc), files=4, destination=None):
    """Nightly upkeep of the shared telemetry store: expire old rows and merge the small
    files of many batches. Without a ``destination``, receivers first fill a new store."""
    if destination is None:
        destination = _out(spark, "shared-store")
        shared_store_ingest(spark, root, destination=destination, runs=1, max_requests=100)
    parts = []
    for signal, (_, store, *_) in ingest.SIGNALS.items():
        report = upkeep.maintain(spark, destination, store, now, retention.DEFAULT_TTLS[store], files)
        parts.append(report.select(F.lit(signal).alias("signal"), *report.columns))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def retention_preview(spark, root, now=dt.datetime(2026, 3, 6, 12, tzinfo=dt.timezone.utc), ttls=None):
    """What a retention run at ``now`` would remove from every store and rollup."""
    spans, logs, points = (_t(spark, root, name) for name in ("spans", "log_records", "metric_points"))
    shown = {
        "spans": ("spans", spans, "timestamp", "day"),
        "log_records": ("logs", logs, "timestamp", "day"),
        "metric_points": ("metrics", points, "timestamp", "day"),
        "trace_index": ("trace_index", traces.trace_index(spans), "min_timestamp", "day"),
        "metrics_5m": ("metrics_5m", metric_ops.rollup_metrics(points, "5 minutes"), "timestamp", "month"),
        "metrics_1h": ("metrics_1h", metric_ops.rollup_metrics(points, "1 hour"), "timestamp", "month"),
        "log_errors_1h": ("log_errors_1h", log_ops.log_errors_hourly(logs), "timestamp", "month"),
        "service_dependencies_1h": ("service_dependencies_1h",
                                    traces.service_dependencies_hourly(spans, exact=False), "timestamp", "month"),
        "span_stats_1h": ("span_stats_1h", span_stats.span_stats_hourly_sketch(spans), "timestamp", "month"),
    }
    limits = {**retention.DEFAULT_TTLS, **(ttls or {})}
    parts = [retention.preview_retention(rows, table, time_col, granularity, now, limits[store])
             for store, (table, rows, time_col, granularity) in shown.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def collector_dashboards(spark, root):
    return service_dashboards.collector_dashboards(_t(spark, root, "scrape_samples"))
