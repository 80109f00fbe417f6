"""OTLP/JSON: parsing against plain Python, and export then read back."""

import base64
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from compare import multiset_diff, norm, spark_rows
from conftest import data_dir
from tracelake.operators import export, flatten
from tracelake.schemas import SPANS_DDL, column_names
from tracelake.sources import otlp_json
from tracelake.sources.tables import read_table

INT_FIELDS = {"startTimeUnixNano", "endTimeUnixNano", "timeUnixNano", "intValue",
              "observedTimeUnixNano", "asInt", "count", "flags"}


def to_decoded(obj):
    """A parsed OTLP/JSON request in the decoded-request layout."""
    if isinstance(obj, list):
        return [to_decoded(x) for x in obj]
    if not isinstance(obj, dict):
        return obj
    out = {}
    for k, v in obj.items():
        if k in INT_FIELDS and v is not None:
            out[k] = int(v)
        elif k == "bucketCounts" and v is not None:
            out[k] = [int(x) for x in v]
        elif k == "bytesValue" and v is not None:
            out[k] = base64.b64decode(v)
        elif k in ("arrayValue", "kvlistValue") and v is not None:
            out[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        else:
            out[k] = to_decoded(v)
    return out


def python_requests(path, field="resourceSpans"):
    requests = []
    for row in pq.read_table(path).to_pylist():
        text = row["value"][:-1] if row["value"].endswith("\r") else row["value"]
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get(field) is None:
            continue
        if sum(obj.get(k) is not None for k in otlp_json.SIGNAL_FIELDS.values()) != 1:
            continue
        requests.append({"request_id": 0, field: to_decoded(obj[field])})
    return requests


def test_json_spans_match_python(spark):
    for sf in ("sf0.01", "odd"):
        root = data_dir(sf)
        stored, _ = brute.flatten_spans(python_requests(f"{root}/otlp_json_lines.parquet"))
        want = [tuple(norm(r[c]) for c in column_names(SPANS_DDL)) for r in stored]
        parsed = otlp_json.parse_lines(read_table(spark, root, "otlp_json_lines"))
        got = spark_rows(flatten.flatten_traces(otlp_json.envelopes(parsed, "traces"), ids="hex"))
        a, b = multiset_diff(got, want)
        assert len(got) == len(want) and not a and not b, (sf, a, b)


def test_bad_lines_are_quarantined(spark):
    lines = spark.createDataFrame(
        [("landing/otlp/traces/day=1/a.jsonl", '{"resourceSpans": []}\r'),
         ("landing/otlp/traces/day=1/a.jsonl", '{"resourceSpans": [{"scopeSp'),  # truncated
         ("landing/otlp/logs/day=1/b.jsonl", ""),
         ("landing/otlp/logs/day=1/b.jsonl", "<html>502 Bad Gateway</html>"),
         ("landing/otlp/metrics/day=1/c.jsonl", '{"resourceMetrics": [], "resourceLogs": []}')],
        "path string, value string")
    parsed = otlp_json.parse_lines(lines)
    assert [r.signal for r in parsed.orderBy("value").collect()].count(None) == 4
    assert otlp_json.bad_lines(parsed).count() == 4


def test_export_then_read_back_is_identity(spark):
    spans = read_table(spark, data_dir("odd"), "spans")
    lines = export.export_lines(spans, max_spans=50)
    sizes = [r.spans for r in lines.select("spans").collect()]
    assert max(sizes) <= 50 and sum(sizes) == spans.count()
    parsed = otlp_json.parse_lines(lines.select(F.lit("x/traces/y").alias("path"), "value"))
    back = flatten.flatten_traces(otlp_json.envelopes(parsed, "traces"), ids="hex")
    cols = column_names(SPANS_DDL)
    # the exported resource: promoted keys hold their columns' values
    resources = F.col("resource_attributes")
    for key, column in export.PROMOTED.items():
        own = F.create_map(F.lit(key), F.col(column))
        rest = F.map_filter(resources, lambda k, v: k != key)
        resources = F.when(F.map_contains_key(resources, key) | (F.col(column) != ""), F.map_concat(rest, own)).otherwise(resources)
    expected = spans.withColumn("resource_attributes", resources).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("parent_span_id", "status_message")
          else F.coalesce(F.col(c), F.create_map().cast("map<string,string>")).alias(c)
          if c == "attributes" else F.col(c) for c in cols])
    a, b = multiset_diff(spark_rows(back.select(*cols)), spark_rows(expected))
    assert not a and not b, (a, b)


def python_bad_lines(path):
    counts = {"traces": 0, "logs": 0, "metrics": 0}
    for row in pq.read_table(path).to_pylist():
        text = row["value"][:-1] if row["value"].endswith("\r") else row["value"]
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        good = isinstance(obj, dict) and sum(
            obj.get(k) is not None for k in otlp_json.SIGNAL_FIELDS.values()) == 1
        if not good:
            for signal in counts:
                if f"/{signal}/" in row["path"]:
                    counts[signal] += 1
    return counts


def test_json_file_ingest_summary(spark, tmp_dir):
    from tracelake.sources.tables import table_path
    from tracelake.streaming import ingest
    root = data_dir("odd")
    path = f"{root}/otlp_json_lines.parquet"
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        query = ingest.start_json_ingest(
            ingest.file_stream(spark, table_path(root, "otlp_json_lines")),
            ingest.IngestPaths(tmp_dir))
        query.awaitTermination()
    got = {r.signal: (r.stored_rows, r.rejected_rows, r.bad_lines)
           for r in ingest.json_ingest_summary(spark, tmp_dir).collect()}
    spans, span_rejects = brute.flatten_spans(python_requests(path, "resourceSpans"))
    logs, log_rejects = brute.flatten_logs(python_requests(path, "resourceLogs"))
    points, point_rejects = brute.flatten_metric_points(python_requests(path, "resourceMetrics"))
    bad = python_bad_lines(path)
    assert got == {"traces": (len(spans), len(span_rejects), bad["traces"]),
                   "logs": (len(logs), len(log_rejects), bad["logs"]),
                   "metrics": (len(points), len(point_rejects), bad["metrics"])}


def test_export_job_writes_all_spans(spark):
    from tracelake.plans import jobs
    written = jobs.export_otlp_json(spark, data_dir("odd"))
    counts = [r.spans for r in written.collect()]
    assert sum(counts) == read_table(spark, data_dir("odd"), "spans").count()
    assert max(counts) <= 1000


def _round_trip(spark, lines, signal, folder):
    export.write_lines(lines, f"{folder}/{signal}")
    parsed = otlp_json.parse_lines(otlp_json.read_otlp_json_files(spark, f"{folder}/{signal}"))
    return otlp_json.envelopes(parsed, signal)


def test_log_export_round_trip(spark, tmp_dir):
    from tracelake.schemas import LOGS_DDL
    logs = read_table(spark, data_dir("odd"), "log_records")
    lines = export.export_log_lines(logs, 40)
    assert sum(r.records for r in lines.collect()) == logs.count()
    back = flatten.flatten_logs(_round_trip(spark, lines, "logs", tmp_dir), ids="hex")
    # OTLP carries nanoseconds only; some stored rows' microsecond timestamps
    # differ from their nanosecond twins, so the twins are compared
    cols = [c for c in column_names(LOGS_DDL)
            if c not in ("resource_attributes", "body_type", "host_name", "timestamp",
                         "observed_timestamp")]
    expected = logs.select(*[F.coalesce(F.col(c), F.create_map().cast("map<string,string>"))
                             .alias(c) if c == "attributes" else F.col(c) for c in cols])
    a, b = multiset_diff(spark_rows(back.select(*cols)), spark_rows(expected))
    assert not a and not b, (a, b)


def test_metric_export_round_trip(spark, tmp_dir):
    from tracelake.schemas import METRICS_DDL
    metrics = read_table(spark, data_dir("odd"), "metric_points")
    lines = export.export_metric_lines(metrics, 40)
    assert sum(r.records for r in lines.collect()) == metrics.count()
    back = flatten.flatten_metrics(_round_trip(spark, lines, "metrics", tmp_dir))
    cols = [c for c in column_names(METRICS_DDL) if c not in ("resource_attributes", "timestamp")]
    a, b = multiset_diff(spark_rows(back.select(*cols)), spark_rows(metrics.select(*cols)))
    assert not a and not b, (a, b)
