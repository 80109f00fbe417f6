"""Flatten OTLP export requests into stored rows, with validation.

An export request is a tree: resource -> scope -> records. Each level is one
``explode``; every record keeps its resource and scope. Records that cannot
be stored get a ``reason`` instead of being dropped silently, so the stored
rows and the reject table together account for every received record.

The same code serves decoded (Parquet) requests, whose ids are
bytes, and OTLP/JSON requests, whose ids are hex text (``ids="hex"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.columns import (SPAN_KIND_LABELS, STATUS_CODE_LABELS,
                                         any_value_text, attributes_to_map, hex_id,
                                         label_of, resource_attr)
from tracelake.schemas import column_names, LOGS_DDL, METRICS_DDL, SPANS_DDL

SPAN_COLUMNS = column_names(SPANS_DDL)
LOG_COLUMNS = column_names(LOGS_DDL)
METRIC_COLUMNS = column_names(METRICS_DDL)


def _id(c: Column, ids: str) -> Column:
    if ids == "bytes":
        return hex_id(c)
    return F.coalesce(F.lower(c), F.lit(""))


def _ts_from_ns(ns: Column) -> Column:
    """Nanoseconds since the epoch to a timestamp, truncated to microseconds
    (exact decimal division, never through a double)."""
    return F.timestamp_micros(F.floor(ns.cast("decimal(20,0)") / F.lit(1000)).cast("long"))


def _long(c: Column) -> Column:
    """A 64-bit integer field that may arrive as a number or as text."""
    return c.try_cast("long")


def _resource_columns(attrs: str) -> list[Column]:
    return [resource_attr(attrs, "service.name").alias("service_name"),
            resource_attr(attrs, "service.namespace").alias("service_namespace"),
            resource_attr(attrs, "service.instance.id").alias("service_instance_id"),
            resource_attr(attrs, "deployment.environment").alias("deployment_environment")]


def _explode_records(exports: DataFrame, resource_field: str, scope_field: str,
                     record_field: str) -> DataFrame:
    """request -> (request_id, resource attrs, scope, record) rows."""
    res = exports.select("request_id", F.explode(resource_field).alias("_r"))
    scope = res.select("request_id",
                       attributes_to_map(F.col("_r.resource.attributes")).alias("resource_attributes"),
                       F.explode(F.col("_r")[scope_field]).alias("_s"))
    return scope.select("request_id", "resource_attributes",
                        F.coalesce(F.col("_s.scope.name"), F.lit("")).alias("instrumentation_scope_name"),
                        F.coalesce(F.col("_s.scope.version"), F.lit(""))
                        .alias("instrumentation_scope_version"),
                        F.explode(F.col("_s")[record_field]).alias("_x"))


# ---------------------------------------------------------------- traces

def span_reject_reason(x: Column | None = None) -> Column:
    """First broken rule of a span, NULL when it can be stored."""
    x = F.col("_x") if x is None else x
    kind = F.coalesce(x["kind"].try_cast("int"), F.lit(0))
    code = F.coalesce(x["status"]["code"].try_cast("int"), F.lit(0))
    start, end = _long(x["startTimeUnixNano"]), _long(x["endTimeUnixNano"])
    return (F.when((kind < 0) | (kind > 5), F.lit("bad_kind"))
            .when(x["status"].isNotNull() & ((code < 0) | (code > 2)), F.lit("bad_status"))
            .when(start.isNull() | (start <= 0) | end.isNull() | (end <= 0), F.lit("bad_time"))
            .when(end < start, F.lit("end_before_start")))


def exploded_spans(exports: DataFrame, ids: str = "bytes") -> DataFrame:
    """Every span of every request with its stored columns and ``reason``."""
    rows = _explode_records(exports, "resourceSpans", "scopeSpans", "spans")
    x = F.col("_x")
    start, end = _long(x["startTimeUnixNano"]), _long(x["endTimeUnixNano"])
    events = F.transform(F.coalesce(x["events"], F.array()), lambda e: F.struct(
        _ts_from_ns(_long(e["timeUnixNano"])).alias("timestamp"),
        e["name"].alias("name"),
        attributes_to_map(e["attributes"]).alias("attributes")))
    links = F.transform(F.coalesce(x["links"], F.array()), lambda link: F.struct(
        _id(link["traceId"], ids).alias("trace_id"),
        _id(link["spanId"], ids).alias("span_id"),
        F.coalesce(link["traceState"], F.lit("")).alias("trace_state"),
        attributes_to_map(link["attributes"]).alias("attributes")))
    return rows.select(
        "request_id",
        _ts_from_ns(start).alias("timestamp"),
        _id(x["traceId"], ids).alias("trace_id"),
        _id(x["spanId"], ids).alias("span_id"),
        _id(x["parentSpanId"], ids).alias("parent_span_id"),
        x["name"].alias("span_name"),
        label_of(F.coalesce(x["kind"].try_cast("int"), F.lit(0)), SPAN_KIND_LABELS).alias("span_kind"),
        _ts_from_ns(start).alias("start_time"),
        _ts_from_ns(end).alias("end_time"),
        start.cast("long").alias("start_time_ns"),
        end.cast("long").alias("end_time_ns"),
        (end - start).cast("long").alias("duration_ns"),
        F.coalesce(label_of(x["status"]["code"].try_cast("int"), STATUS_CODE_LABELS), F.lit("unset"))
        .alias("status_code"),
        F.coalesce(x["status"]["message"], F.lit("")).alias("status_message"),
        *_resource_columns("resource_attributes"),
        attributes_to_map(x["attributes"]).alias("attributes"),
        "resource_attributes",
        events.alias("events"),
        links.alias("links"),
        "instrumentation_scope_name", "instrumentation_scope_version",
        span_reject_reason().alias("reason"))


def flatten_traces(exports: DataFrame, ids: str = "bytes") -> DataFrame:
    """One stored span row per valid span of every request."""
    return exploded_spans(exports, ids).where(F.col("reason").isNull()).select(*SPAN_COLUMNS)


def split_invalid_spans(exports: DataFrame, ids: str = "bytes") -> DataFrame:
    """The spans that cannot be stored, with the first rule each breaks."""
    return (exploded_spans(exports, ids).where(F.col("reason").isNotNull())
            .select("request_id", "trace_id", "span_id", "reason"))


# ------------------------------------------------------------------ logs

def log_reject_reason(x: Column | None = None) -> Column:
    """First broken rule of a log record, NULL when it can be stored."""
    x = F.col("_x") if x is None else x
    t = _long(x["timeUnixNano"])
    sev = x["severityNumber"].try_cast("int")
    return (F.when(t.isNull() | (t <= 0), F.lit("bad_time"))
            .when(sev.isNotNull() & ((sev < 0) | (sev > 24)), F.lit("bad_severity")))


def log_body(body: Column) -> tuple[Column, Column]:
    """Body text (strings as is, other values by the attribute text rule, ''
    when absent) and its body_type (json, bytes or string)."""
    text = F.coalesce(body["stringValue"], any_value_text(body), F.lit(""))
    kind = (F.when(body["kvlistValue"].isNotNull() | body["arrayValue"].isNotNull(), F.lit("json"))
            .when(body["bytesValue"].isNotNull() & body["stringValue"].isNull(), F.lit("bytes"))
            .otherwise(F.lit("string")))
    return text, kind


def exploded_logs(exports: DataFrame, ids: str = "bytes") -> DataFrame:
    rows = _explode_records(exports, "resourceLogs", "scopeLogs", "logRecords")
    x = F.col("_x")
    body, body_type = log_body(x["body"])
    return rows.select(
        "request_id",
        _ts_from_ns(_long(x["timeUnixNano"])).alias("timestamp"),
        _ts_from_ns(_long(x["observedTimeUnixNano"])).alias("observed_timestamp"),
        _long(x["timeUnixNano"]).alias("timestamp_ns"),
        _long(x["observedTimeUnixNano"]).alias("observed_timestamp_ns"),
        F.coalesce(x["severityNumber"].try_cast("int"), F.lit(0)).alias("severity_number"),
        F.coalesce(x["severityText"], F.lit("")).alias("severity_text"),
        body.alias("body"), body_type.alias("body_type"),
        *_resource_columns("resource_attributes"),
        resource_attr("resource_attributes", "host.name").alias("host_name"),
        _id(x["traceId"], ids).alias("trace_id"),
        _id(x["spanId"], ids).alias("span_id"),
        F.pmod(F.coalesce(_long(x["flags"]), F.lit(0)), F.lit(256)).cast("int")
        .alias("trace_flags"),
        attributes_to_map(x["attributes"]).alias("attributes"),
        "resource_attributes",
        "instrumentation_scope_name", "instrumentation_scope_version",
        log_reject_reason().alias("reason"))


def flatten_logs(exports: DataFrame, ids: str = "bytes") -> DataFrame:
    """One stored log row per valid record of every request."""
    return exploded_logs(exports, ids).where(F.col("reason").isNull()).select(*LOG_COLUMNS)


def split_invalid_logs(exports: DataFrame, ids: str = "bytes") -> DataFrame:
    return (exploded_logs(exports, ids).where(F.col("reason").isNotNull())
            .select("request_id", "trace_id", "span_id", "reason"))


# --------------------------------------------------------------- metrics


def _empty(dtype: str) -> Column:
    return F.array().cast(dtype)


def _point(metric_type, reason, p, value, counts=None, bounds=None) -> Column:
    return F.struct(
        F.lit(metric_type).alias("metric_type") if isinstance(metric_type, str)
        else metric_type.alias("metric_type"),
        F.lit(reason).cast("string").alias("reason"),
        attributes_to_map(p["attributes"]).alias("attributes"),
        _long(p["timeUnixNano"]).alias("time_ns"),
        value.cast("double").alias("value"),
        (F.transform(counts, lambda c: _long(c)) if counts is not None
         else _empty("array<bigint>")).alias("bucket_counts"),
        (bounds if bounds is not None else _empty("array<double>")).cast("array<double>")
        .alias("explicit_bounds"))


def exploded_metric_points(exports: DataFrame) -> DataFrame:
    """One row per data point (or per metric without data), with ``reason``."""
    rows = _explode_records(exports, "resourceMetrics", "scopeMetrics", "metrics")
    m = F.col("_x")
    fields = set(exports.select(F.explode("resourceMetrics").alias("r"))
                 .select(F.explode("r.scopeMetrics").alias("s"))
                 .select(F.explode("s.metrics").alias("m")).select("m.*").columns)

    def pts(kind):
        return F.coalesce(m[kind]["dataPoints"], F.array()) if kind in fields else F.array()

    def number(p):
        return F.coalesce(p["asDouble"].try_cast("double"), _long(p["asInt"]).cast("double"))

    sum_type = F.when(F.coalesce(m["sum"]["isMonotonic"], F.lit(False)), F.lit("counter")) \
        .otherwise(F.lit("gauge"))
    parts = [
        F.transform(pts("gauge"), lambda p: _point("gauge", None, p, number(p))),
        F.transform(pts("sum"), lambda p: _point(sum_type, None, p, number(p))),
        F.transform(pts("histogram"), lambda p: _point(
            "histogram", None, p, p["sum"], p["bucketCounts"], p["explicitBounds"])),
        F.transform(pts("summary"), lambda p: _point("summary", None, p, p["sum"])),
    ]
    present = [m[k].isNotNull() for k in ("gauge", "sum", "histogram", "summary") if k in fields]
    if "exponentialHistogram" in fields:
        parts.append(F.transform(pts("exponentialHistogram"), lambda p: _point(
            "histogram", "exponential_histogram", p, p["sum"])))
        present.append(m["exponentialHistogram"].isNotNull())
    any_present = F.lit(False)
    for cond in present:
        any_present = any_present | cond
    empty_point = F.struct(
        F.lit("gauge").alias("metric_type"), F.lit("no_data").alias("reason"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        F.lit(None).cast("long").alias("time_ns"), F.lit(None).cast("double").alias("value"),
        _empty("array<bigint>").alias("bucket_counts"), _empty("array<double>").alias("explicit_bounds"))
    parts.append(F.when(~any_present, F.array(empty_point))
                 .otherwise(F.filter(F.array(empty_point), lambda _: F.lit(False))))
    points = rows.select("request_id", "resource_attributes", "instrumentation_scope_name",
                         "instrumentation_scope_version", m["name"].alias("metric_name"),
                         F.explode(F.concat(*parts)).alias("_p"))
    p = F.col("_p")
    reason = F.coalesce(p["reason"], F.when(p["time_ns"].isNull() | (p["time_ns"] <= 0),
                                            F.lit("bad_time")))
    return points.select(
        "request_id",
        _ts_from_ns(p["time_ns"]).alias("timestamp"),
        p["time_ns"].alias("timestamp_ns"),
        "metric_name",
        p["metric_type"].alias("metric_type"),
        p["value"].alias("value"),
        p["bucket_counts"].alias("bucket_counts"),
        p["explicit_bounds"].alias("explicit_bounds"),
        *_resource_columns("resource_attributes"),
        p["attributes"].alias("attributes"),
        "resource_attributes",
        "instrumentation_scope_name", "instrumentation_scope_version",
        reason.alias("reason"))


def flatten_metrics(exports: DataFrame) -> DataFrame:
    """One stored metric row per valid data point of every request."""
    return exploded_metric_points(exports).where(F.col("reason").isNull()) \
        .select(*METRIC_COLUMNS)


def split_invalid_metrics(exports: DataFrame) -> DataFrame:
    return (exploded_metric_points(exports).where(F.col("reason").isNotNull())
            .select("request_id", "metric_name", "reason"))


# -------------------------------------------------------------- counts

def _per_scope(exports: DataFrame, resource_field: str, scope_field: str) -> DataFrame:
    """(service_name, scope) rows: the resource's service name is computed
    once per resource, records stay unexploded inside the scope."""
    res = exports.select(F.explode(resource_field).alias("_r"))
    return res.select(
        resource_attr(attributes_to_map(F.col("_r.resource.attributes")), "service.name")
        .alias("service_name"),
        F.explode(F.col("_r")[scope_field]).alias("_s"))


def received_counts(trace_exports: DataFrame, log_exports: DataFrame,
                    metric_exports: DataFrame) -> DataFrame:
    """Records received per signal and service, and how many are storable.

    Records are counted with array sizes and filters inside each scope, so
    no per-record rows are built."""
    def counted(df, signal, received, stored):
        return (df.groupBy("service_name")
                .agg(F.sum(received).cast("long").alias("received"),
                     F.sum(stored).cast("long").alias("stored"))
                .select(F.lit(signal).alias("signal"), "service_name", "received", "stored"))

    spans = F.coalesce(F.col("_s.spans"), F.array())
    traces = counted(_per_scope(trace_exports, "resourceSpans", "scopeSpans"), "traces",
                     F.size(spans), F.size(F.filter(spans, lambda x: span_reject_reason(x)
                                                    .isNull())))
    records = F.coalesce(F.col("_s.logRecords"), F.array())
    logs = counted(_per_scope(log_exports, "resourceLogs", "scopeLogs"), "logs",
                   F.size(records), F.size(F.filter(records, lambda x: log_reject_reason(x)
                                                    .isNull())))
    scopes = _per_scope(metric_exports, "resourceMetrics", "scopeMetrics")
    metrics = scopes.select("service_name", F.explode(
        F.coalesce(F.col("_s.metrics"), F.array())).alias("_m"))
    fields = set(metrics.select("_m.*").columns)
    kinds = [k for k in ("gauge", "sum", "histogram", "summary") if k in fields]

    def points(kind):
        return F.coalesce(F.col("_m")[kind]["dataPoints"], F.array())

    def timed(kind):
        return F.size(F.filter(points(kind), lambda p: _long(p["timeUnixNano"]) > 0))

    all_kinds = kinds + (["exponentialHistogram"] if "exponentialHistogram" in fields else [])
    total = F.lit(0)
    for kind in all_kinds:
        total = total + F.size(points(kind))
    present = F.lit(False)
    for kind in all_kinds:
        present = present | F.col("_m")[kind].isNotNull()
    storable = F.lit(0)
    for kind in kinds:
        storable = storable + timed(kind)
    metric_counts = counted(metrics, "metrics",
                            F.when(present, total).otherwise(F.lit(1)), storable)
    return traces.unionByName(logs).unionByName(metric_counts)
