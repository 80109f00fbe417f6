"""Fixed schemas of the stores, the rollup tables and the reject tables.

Open-ended data lives in ``map<string,string>`` columns; nanosecond times are
kept as ``bigint`` twins next to microsecond timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ATTRS = "map<string,string>"

RESOURCE_COLUMNS = (
    "service_name string, service_namespace string, service_instance_id string, "
    "deployment_environment string"
)

SPANS_DDL = (
    "timestamp timestamp, trace_id string, span_id string, parent_span_id string, "
    "span_name string, span_kind string, start_time timestamp, end_time timestamp, "
    "start_time_ns bigint, end_time_ns bigint, duration_ns bigint, status_code string, "
    f"status_message string, {RESOURCE_COLUMNS}, attributes {ATTRS}, "
    f"resource_attributes {ATTRS}, "
    f"events array<struct<timestamp:timestamp,name:string,attributes:{ATTRS}>>, "
    f"links array<struct<trace_id:string,span_id:string,trace_state:string,attributes:{ATTRS}>>, "
    "instrumentation_scope_name string, instrumentation_scope_version string"
)

LOGS_DDL = (
    "timestamp timestamp, observed_timestamp timestamp, timestamp_ns bigint, "
    "observed_timestamp_ns bigint, severity_number int, severity_text string, body string, "
    f"body_type string, {RESOURCE_COLUMNS}, host_name string, trace_id string, "
    f"span_id string, trace_flags int, attributes {ATTRS}, resource_attributes {ATTRS}, "
    "instrumentation_scope_name string, instrumentation_scope_version string"
)

METRICS_DDL = (
    "timestamp timestamp, timestamp_ns bigint, metric_name string, metric_type string, "
    "value double, bucket_counts array<bigint>, explicit_bounds array<double>, "
    f"{RESOURCE_COLUMNS}, attributes {ATTRS}, resource_attributes {ATTRS}, "
    "instrumentation_scope_name string, instrumentation_scope_version string"
)

METRICS_ROLLUP_DDL = (
    "timestamp timestamp, metric_name string, service_name string, metric_type string, "
    f"attributes {ATTRS}, value_avg double, value_min double, value_max double, "
    "value_sum double, value_count bigint"
)

LOG_ERRORS_DDL = (
    "timestamp timestamp, service_name string, severity_text string, error_count bigint, "
    "sample_messages array<string>"
)

TRACE_INDEX_DDL = (
    "trace_id string, min_timestamp timestamp, max_timestamp timestamp, "
    "service_names array<string>, root_service_name string, root_span_name string, "
    "duration_ns bigint, span_count bigint, has_errors boolean"
)

SPAN_STATS_DDL = (
    "timestamp timestamp, service_name string, span_name string, span_kind string, "
    "call_count bigint, error_count bigint, avg_duration_ns double, min_duration_ns bigint, "
    "max_duration_ns bigint, p50_duration_ns double, p95_duration_ns double, "
    "p99_duration_ns double"
)

SPAN_SKETCHES_DDL = (
    "timestamp timestamp, service_name string, span_name string, span_kind string, "
    "call_count bigint, error_count bigint, duration_sum decimal(38,0), min_duration_ns bigint, "
    "max_duration_ns bigint, duration_sketch binary"
)

DEPENDENCIES_DDL = (
    "timestamp timestamp, parent_service string, child_service string, call_count bigint, "
    "error_count bigint, avg_duration_ns double, p95_duration_ns double, "
    "p99_duration_ns double"
)

SPAN_REJECTS_DDL = "request_id bigint, trace_id string, span_id string, reason string"
LOG_REJECTS_DDL = "request_id bigint, trace_id string, span_id string, reason string"
METRIC_REJECTS_DDL = "request_id bigint, metric_name string, reason string"

# Store name -> (schema, time column used for partitioning, retention, sort key).
STORES = {
    "spans": (SPANS_DDL, "timestamp", ("trace_id", "span_id", "timestamp")),
    "log_records": (LOGS_DDL, "timestamp", ("timestamp", "severity_number", "service_name")),
    "metric_points": (METRICS_DDL, "timestamp", ("timestamp", "metric_name", "service_name")),
    "metrics_5m": (METRICS_ROLLUP_DDL, "timestamp", ("timestamp", "metric_name", "service_name")),
    "metrics_1h": (METRICS_ROLLUP_DDL, "timestamp", ("timestamp", "metric_name", "service_name")),
    "log_errors_1h": (LOG_ERRORS_DDL, "timestamp", ("timestamp", "service_name", "severity_text")),
    "trace_index": (TRACE_INDEX_DDL, "min_timestamp", ("trace_id", "min_timestamp")),
    "service_dependencies_1h": (DEPENDENCIES_DDL, "timestamp",
                                ("timestamp", "parent_service", "child_service")),
    "span_stats_1h": (SPAN_STATS_DDL, "timestamp", ("timestamp", "service_name", "span_name")),
    "span_sketches_1h": (SPAN_SKETCHES_DDL, "timestamp", ("timestamp", "service_name", "span_name")),
}


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL list, without a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names
