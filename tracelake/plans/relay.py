"""Relay received telemetry to OTLP/JSON files, for another collector or an archive.

Spans, log records and metric points of the export requests, and the lines of
application log files, are written as export requests of one line each. Traces and logs
carry additional resource attributes, so that a receiver knows where they passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.operators import export, flatten
from tracelake.operators.logs import upsert_resource_attributes
from tracelake.sources import log_files, otlp_json


def _marked(rows: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """``rows`` with resource attributes set, and with them the columns that hold some of these."""
    own = {column: F.lit(attributes[key]) for key, column in export.PROMOTED.items() if key in attributes}
    return upsert_resource_attributes(rows, attributes).withColumns(own)


def relay_to_files(traces: DataFrame, logs: DataFrame, metrics: DataFrame, log_lines: DataFrame,
                   destination: str, attributes: dict[str, str]) -> None:
    """Write the records of export requests and log lines (path, offset, value,
    observed_at) to the new folders ``traces``, ``logs`` and ``metrics`` under
    ``destination``; ``attributes`` are set or overwritten on traces and logs."""
    columns = schemas.column_names(schemas.LOGS_DDL)
    records = flatten.flatten_logs(logs).select(*columns).unionByName(log_files.log_rows(log_lines).select(*columns))
    export.write_lines(export.export_lines(_marked(flatten.flatten_traces(traces), attributes)), f"{destination}/traces")
    export.write_lines(export.export_log_lines(_marked(records, attributes)), f"{destination}/logs")
    export.write_lines(export.export_metric_lines(flatten.flatten_metrics(metrics)), f"{destination}/metrics")


def read_relayed(spark: SparkSession, destination: str) -> DataFrame:
    """One row per record in the files of :func:`relay_to_files`: its signal, service,
    name (of the span or metric, or the log body) and resource attributes."""
    parts = []
    readers = {"traces": (flatten.flatten_traces, {"ids": "hex"}, "span_name"),
               "logs": (flatten.flatten_logs, {"ids": "hex"}, "body"),
               "metrics": (flatten.flatten_metrics, {}, "metric_name")}
    for signal, (flat, options, name) in readers.items():
        parsed = otlp_json.parse_lines(otlp_json.read_otlp_json_files(spark, f"{destination}/{signal}"))
        parts.append(flat(otlp_json.envelopes(parsed, signal), **options)
                     .select(F.lit(signal).alias("signal"), "service_name", F.col(name).alias("name"), "resource_attributes"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
