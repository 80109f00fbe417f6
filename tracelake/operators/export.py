"""Export stored spans as OTLP/JSON lines, the inverse of JSON ingest.

Spans are grouped by resource (its attribute map) and scope; each group is
cut into chunks of at most ``max_spans`` spans, and each chunk becomes one
export request line. Chunks are numbered inside each input partition
(row position within the (group, partition) cell, then integer division),
so even a resource holding most spans is split over all tasks rather than
numbered by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.functions.columns import SPAN_KIND_LABELS, STATUS_CODE_LABELS, series_key

KIND_CODES = {"internal": 1, "server": 2, "client": 3, "producer": 4, "consumer": 5}
STATUS_CODES = {label: code for code, label in STATUS_CODE_LABELS.items()}
assert set(KIND_CODES) == set(SPAN_KIND_LABELS.values())


def _code(col: str, codes: dict[str, int]):
    expr = F.lit(0)
    for label, code in codes.items():
        expr = F.when(F.col(col) == label, F.lit(code)).otherwise(expr)
    return expr


def _attrs(m):
    """A string map as OTLP attributes with stringValue, in key order."""
    return F.transform(F.array_sort(F.map_entries(F.coalesce(m, F.create_map()
                                                             .cast("map<string,string>")))),
                       lambda e: F.struct(e["key"].alias("key"),
                                          F.struct(e["value"].alias("stringValue"))
                                          .alias("value")))


def _ns_text(ts):
    return (F.unix_micros(ts) * 1000).cast("string")


def span_json_struct():
    return F.struct(
        F.col("trace_id").alias("traceId"),
        F.col("span_id").alias("spanId"),
        F.coalesce(F.col("parent_span_id"), F.lit("")).alias("parentSpanId"),
        F.col("span_name").alias("name"),
        _code("span_kind", KIND_CODES).alias("kind"),
        F.col("start_time_ns").cast("string").alias("startTimeUnixNano"),
        F.col("end_time_ns").cast("string").alias("endTimeUnixNano"),
        _attrs(F.col("attributes")).alias("attributes"),
        F.transform(F.coalesce("events", F.array()), lambda e: F.struct(
            _ns_text(e["timestamp"]).alias("timeUnixNano"), e["name"].alias("name"),
            _attrs(e["attributes"]).alias("attributes"))).alias("events"),
        F.transform(F.coalesce("links", F.array()), lambda link: F.struct(
            link["trace_id"].alias("traceId"), link["span_id"].alias("spanId"),
            link["trace_state"].alias("traceState"),
            _attrs(link["attributes"]).alias("attributes"))).alias("links"),
        F.struct(_code("status_code", STATUS_CODES).alias("code"),
                 F.coalesce(F.col("status_message"), F.lit("")).alias("message"))
        .alias("status"))


PROMOTED = {"service.name": "service_name", "service.namespace": "service_namespace",
            "service.instance.id": "service_instance_id",
            "deployment.environment": "deployment_environment"}


def export_resource():
    """The resource attributes to export: the stored map, with the promoted keys
    taken from their columns. A key that the map lacks stays out if its column is ''."""
    stored = F.coalesce(F.col("resource_attributes"), F.create_map().cast("map<string,string>"))
    kept = F.map_filter(stored, lambda k, v: ~k.isin(list(PROMOTED)))
    promoted = F.filter(
        F.array(*[F.struct(F.lit(key).alias("key"), F.coalesce(F.col(col), F.lit("")).alias("value"))
                  for key, col in PROMOTED.items()]),
        lambda e: (e["value"] != "") | F.map_contains_key(stored, e["key"]))
    return F.map_concat(kept, F.map_from_entries(promoted))


def export_lines(spans: DataFrame, max_spans: int = 1000) -> DataFrame:
    """One OTLP/JSON export request per line (column ``value``) plus the
    number of spans it carries (``spans``)."""
    group = [series_key(export_resource()).alias("_res"),
             F.col("instrumentation_scope_name").alias("_scope"),
             F.col("instrumentation_scope_version").alias("_version")]
    keyed = (spans.select(*group, span_json_struct().alias("_span"),
                          F.col("resource_attributes"))
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    cell = Window.partitionBy("_res", "_scope", "_version", "_pid").orderBy("_mid")
    chunked = keyed.withColumn("_chunk", F.floor((F.row_number().over(cell) - 1) / max_spans))
    lines = chunked.groupBy("_res", "_scope", "_version", "_pid", "_chunk").agg(
        F.collect_list("_span").alias("_spans"))
    request = F.struct(F.array(F.struct(
        F.struct(_attrs(F.map_from_entries("_res")).alias("attributes")).alias("resource"),
        F.array(F.struct(
            F.struct(F.col("_scope").alias("name"), F.col("_version").alias("version"))
            .alias("scope"),
            F.col("_spans").alias("spans"))).alias("scopeSpans"))).alias("resourceSpans"))
    return lines.select(F.to_json(request).alias("value"), F.size("_spans").cast("long")
                        .alias("spans"))


def write_otlp_json(spark: SparkSession, spans: DataFrame, path: str,
                    max_spans: int = 1000) -> DataFrame:
    """Write export lines as text files under ``path``; returns one row per
    written line: its file and its span count."""
    write_lines(export_lines(spans, max_spans), path)
    written = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")
    per_line = F.aggregate(F.flatten(F.transform(
        F.from_json("value", "resourceSpans array<struct<scopeSpans:array<struct<"
                             "spans:array<struct<spanId:string>>>>>>")["resourceSpans"],
        lambda r: F.transform(r["scopeSpans"], lambda s: F.size(s["spans"])))),
        F.lit(0), lambda a, x: a + x)
    return written.select("path", per_line.cast("long").alias("spans"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write export lines of any signal as text files under the new folder
    ``path``, for ``read_otlp_json_files`` to read back."""
    lines.select("value").write.mode("errorifexists").text(path)


def _chunked_lines(rows: DataFrame, record: str, resource_field: str, scope_field: str,
                   records_field: str, max_records: int) -> DataFrame:
    """Group (resource, scope, record struct) rows into export request lines
    of at most ``max_records`` records, numbered per input partition."""
    keyed = (rows.withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    cell = Window.partitionBy("_res", "_scope", "_version", "_pid").orderBy("_mid")
    chunked = keyed.withColumn("_chunk",
                               F.floor((F.row_number().over(cell) - 1) / max_records))
    lines = chunked.groupBy("_res", "_scope", "_version", "_pid", "_chunk").agg(
        F.collect_list(record).alias("_records"))
    request = F.struct(F.array(F.struct(
        F.struct(_attrs(F.map_from_entries("_res")).alias("attributes")).alias("resource"),
        F.array(F.struct(
            F.struct(F.col("_scope").alias("name"), F.col("_version").alias("version"))
            .alias("scope"),
            F.col("_records").alias(records_field))).alias(scope_field))).alias(resource_field))
    return lines.select(F.to_json(request).alias("value"),
                        F.size("_records").cast("long").alias("records"))


def _group_columns():
    return [series_key(export_resource()).alias("_res"),
            F.col("instrumentation_scope_name").alias("_scope"),
            F.col("instrumentation_scope_version").alias("_version")]


def export_log_lines(logs: DataFrame, max_records: int = 1000) -> DataFrame:
    """Stored log rows as OTLP/JSON export lines (bodies as stringValue)."""
    record = F.struct(
        F.col("timestamp_ns").cast("string").alias("timeUnixNano"),
        F.col("observed_timestamp_ns").cast("string").alias("observedTimeUnixNano"),
        F.col("severity_number").alias("severityNumber"),
        F.col("severity_text").alias("severityText"),
        F.struct(F.col("body").alias("stringValue")).alias("body"),
        _attrs(F.col("attributes")).alias("attributes"),
        F.col("trace_flags").cast("string").alias("flags"),
        F.col("trace_id").alias("traceId"), F.col("span_id").alias("spanId"))
    return _chunked_lines(logs.select(*_group_columns(), record.alias("_record")), "_record",
                          "resourceLogs", "scopeLogs", "logRecords", max_records)


def export_metric_lines(metrics: DataFrame, max_records: int = 1000) -> DataFrame:
    """Stored metric points as OTLP/JSON export lines, one metric per point:
    gauges as gauge, counters as monotonic sums, histograms with their
    buckets, summaries with their sum."""
    point = F.struct(
        _attrs(F.col("attributes")).alias("attributes"),
        F.col("timestamp_ns").cast("string").alias("timeUnixNano"),
        F.col("value").alias("asDouble"))
    hist_point = F.struct(
        _attrs(F.col("attributes")).alias("attributes"),
        F.col("timestamp_ns").cast("string").alias("timeUnixNano"),
        F.col("value").alias("sum"),
        F.transform("bucket_counts", lambda c: c.cast("string")).alias("bucketCounts"),
        F.col("explicit_bounds").alias("explicitBounds"))
    kind = F.col("metric_type")
    metric = F.struct(
        F.col("metric_name").alias("name"),
        F.when(kind == "gauge", F.struct(F.array(point).alias("dataPoints"))).alias("gauge"),
        F.when(kind == "counter", F.struct(F.array(point).alias("dataPoints"),
                                           F.lit(2).alias("aggregationTemporality"),
                                           F.lit(True).alias("isMonotonic"))).alias("sum"),
        F.when(kind == "histogram", F.struct(F.array(hist_point).alias("dataPoints"),
                                             F.lit(2).alias("aggregationTemporality")))
        .alias("histogram"),
        F.when(kind == "summary", F.struct(F.array(F.struct(
            _attrs(F.col("attributes")).alias("attributes"),
            F.col("timestamp_ns").cast("string").alias("timeUnixNano"),
            F.col("value").alias("sum"))).alias("dataPoints"))).alias("summary"))
    return _chunked_lines(metrics.select(*_group_columns(), metric.alias("_record")), "_record",
                          "resourceMetrics", "scopeMetrics", "metrics", max_records)
