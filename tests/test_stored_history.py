"""Answers from stored rollups after the raw rows have expired, and traces found by the index."""

import datetime as dt

from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake import schemas
from tracelake.operators import span_stats, traces
from tracelake.plans import incidents, jobs, tables
from tracelake.sources.tables import read_store, read_table

UTC = dt.timezone.utc


def same(a_df, b_df):
    a, b = multiset_diff(spark_rows(a_df), spark_rows(b_df))
    assert not a and not b, (a, b)


def test_operation_latency_comes_from_stored_sketches(spark):
    start, end = dt.datetime(2025, 3, 4, tzinfo=UTC), dt.datetime(2025, 3, 7, tzinfo=UTC)
    found = jobs.operation_latency_report(spark, data_dir("odd"), start, end)
    spans = read_table(spark, data_dir("odd"), "spans").where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    keys = span_stats.SPAN_STATS_KEYS[1:]
    values = {tuple(r[:3]): r for r in spans.groupBy(*keys).agg(
        F.sort_array(F.collect_list("duration_ns")).alias("all"), F.count_if(F.col("status_code") == "error").alias("errors")).collect()}
    rows = found.collect()
    assert {tuple(r[:3]) for r in rows} == set(values)
    for r in rows:
        durations = values[tuple(r[:3])]["all"]
        n = len(durations)
        assert (r.call_count, r.error_count, r.min_duration_ns, r.max_duration_ns) == (n, values[tuple(r[:3])].errors, durations[0], durations[-1])
        for p, value in ((0.5, r.p50_duration_ns), (0.95, r.p95_duration_ns), (0.99, r.p99_duration_ns)):
            assert sum(d < value for d in durations) <= -(-(p + 0.01) * n // 1)
            assert sum(d <= value for d in durations) >= (p - 0.01) * n // 1


def test_metric_history_counts_every_point_once(spark):
    points = read_table(spark, data_dir("odd"), "metric_points")
    history = jobs.metric_history(spark, data_dir("odd"))
    hour = F.date_trunc("HOUR", "timestamp").alias("hour")
    entries = F.array_sort(F.map_entries("attributes")).alias("entries")
    keys = ["metric_name", "service_name", "metric_type"]
    same(history.groupBy(hour, *keys, entries).agg(F.sum("value_count")), points.groupBy(hour, *keys, entries).agg(F.count("*")))
    assert {r.resolution for r in history.select("resolution").distinct().collect()} == {"5m", "1h"}
    assert spark.table("metrics_1h").count() > 0 and spark.table("metric_points").count() == 0
    later = jobs.metric_history(spark, data_dir("odd"), dt.datetime(2027, 1, 1, tzinfo=UTC))
    assert later.count() == 0


def test_incident_timeline_reads_only_the_days_of_its_traces(spark, tmp_dir):
    # Made-up traces: one crosses midnight, one failed on another day, one never failed.
    def span(trace, number, time, status="ok"):
        at = dt.datetime.fromisoformat(time)
        return (at, trace, number, f"op {number}", status, "shop", int(at.timestamp()) * 10 ** 9, 5)

    rows = [span("a", "1", "2025-03-04T23:59:00"), span("a", "2", "2025-03-05T00:10:00", "error"), span("a", "2", "2025-03-05T00:10:00", "error"),
            span("b", "1", "2025-03-07T10:00:00", "error"), span("c", "1", "2025-03-05T01:00:00"), span("", "9", "2025-03-05T02:00:00", "error")]
    ddl = ("timestamp timestamp, trace_id string, span_id string, span_name string, status_code string, service_name string, "
           "start_time_ns long, duration_ns long")
    spans = spark.createDataFrame(rows, ddl).withColumns(
        {"parent_span_id": F.lit(""), "start_time": F.col("timestamp"), "end_time": F.col("timestamp")})
    tables.write_table(spans, f"{tmp_dir}/spans", "timestamp", "day")
    stored = read_store(spark, f"{tmp_dir}/spans", f"{ddl}, parent_span_id string, start_time timestamp, end_time timestamp, date date")
    logs = spark.createDataFrame([("a", 7, "", "shop", "late", "INFO"), ("c", 8, "", "shop", "other", "INFO")],
                                 "trace_id string, timestamp_ns long, span_id string, service_name string, body string, severity_text string")
    index = traces.trace_index(stored)
    start, end = dt.datetime(2025, 3, 5, tzinfo=UTC), dt.datetime(2025, 3, 6, tzinfo=UTC)
    found = incidents.incident_timeline(stored, logs, index, start, end)
    assert sorted((r.trace_id, r.kind, r.text) for r in found.collect()) == [("a", "log", "late"), ("a", "span", "op 1"), ("a", "span", "op 2")]
    assert incidents.incident_timeline(stored, logs, index, start, end, "other").count() == 0
    hit = spark.createDataFrame([("a",)], "trace_id string")
    plan = incidents.spans_of(stored, index, hit)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [date" in plan
    assert incidents.trace_days(index, hit) == [dt.date(2025, 3, 4), dt.date(2025, 3, 5)]


def test_stored_sketch_rows_merge_like_one_pass(spark):
    found = jobs.span_stats_hourly_sketch(spark, data_dir("odd"))
    assert found.columns == schemas.column_names(schemas.SPAN_STATS_DDL)
    whole = span_stats.span_stats_hourly_sketch(read_table(spark, data_dir("odd"), "spans"))
    exact = [c for c in found.columns if not c.startswith("p")]
    same(found.select(*exact), whole.select(*exact))
