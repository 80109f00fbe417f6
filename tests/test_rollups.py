"""Rollup partials merge into the one-shot rollups; live windows stay
within their on-time and full counts."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake.operators import logs as log_ops
from tracelake.operators import metrics as metric_ops
from tracelake.operators import span_stats, traces
from tracelake.plans import jobs, tables
from tracelake.sources.tables import read_table, table_path
from tracelake.streaming import ingest, rollups


def same(a_df, b_df):
    a, b = multiset_diff(spark_rows(a_df), spark_rows(b_df))
    assert not a and not b, (a, b)


@pytest.mark.parametrize("batch_rows", [7, 1000])
def test_merged_batch_partials_equal_rollup(spark, batch_rows):
    metrics = read_table(spark, data_dir("odd"), "metric_points")
    same(metric_ops.merge_rollup_partials(metrics, batch_rows),
         metric_ops.rollup_metrics(metrics, "5 minutes"))


def test_hourly_equals_merged_five_minute(spark):
    metrics = read_table(spark, data_dir("odd"), "metric_points")
    same(metric_ops.merge_rollups(metric_ops.rollup_metrics(metrics, "5 minutes"), "1 hour"),
         metric_ops.rollup_metrics(metrics, "1 hour"))


def test_log_error_partials_merge(spark):
    logs = read_table(spark, data_dir("odd"), "log_records")
    halves = logs.randomSplit([0.5, 0.5], seed=3)
    partials = log_ops.log_error_partials(halves[0]).unionByName(
        log_ops.log_error_partials(halves[1]))
    same(log_ops.merge_log_error_partials(partials), log_ops.log_errors_hourly(logs))


def test_streamed_rollups_equal_batch(spark, tmp_dir):
    root = data_dir("odd")
    for _ in range(2):  # a second start resumes from the checkpoints and adds nothing
        for start, table in ((rollups.start_metric_rollups, "metric_points"),
                             (rollups.start_span_rollups, "spans"),
                             (rollups.start_log_rollups, "log_records")):
            start(ingest.file_stream(spark, table_path(root, table)),
                  tmp_dir).awaitTermination()
    metrics = read_table(spark, root, "metric_points")
    spans = read_table(spark, root, "spans")
    same(rollups.read_metric_rollup(spark, tmp_dir, "5m"),
         metric_ops.rollup_metrics(metrics, "5 minutes"))
    same(rollups.read_metric_rollup(spark, tmp_dir, "1h"),
         metric_ops.rollup_metrics(metrics, "1 hour"))
    same(rollups.read_trace_index(spark, tmp_dir), traces.trace_index(spans))
    same(rollups.read_log_errors(spark, tmp_dir),
         log_ops.log_errors_hourly(read_table(spark, root, "log_records")))


def on_time_and_full(path, key_of, delay=dt.timedelta(minutes=10)):
    rows = pq.read_table(path).to_pylist()
    full, on_time, high = Counter(), Counter(), None
    for r in rows:
        key = key_of(r)
        if key is None:
            continue
        full[key] += 1
        if high is None or r["timestamp"] >= high - delay:
            on_time[key] += 1
        high = r["timestamp"] if high is None else max(high, r["timestamp"])
    return on_time, full


def test_live_ingest_rate_bounds(spark):
    root = data_dir("sf0.01")
    got = {r.time.replace(tzinfo=None): r.span_count
           for r in jobs.live_ingest_rate(spark, root).collect()}
    on_time, full = on_time_and_full(
        f"{root}/spans.parquet",
        lambda r: r["timestamp"].replace(second=0, microsecond=0, tzinfo=None))
    for minute, n in on_time.items():
        assert minute in got
    for minute, n in got.items():
        assert on_time[minute] <= n <= full[minute]


def test_live_route_rate_bounds(spark):
    root = data_dir("odd")
    got = {(r.timestamp.replace(tzinfo=None), r.service_name, r.http_route): r.request_count
           for r in jobs.live_route_rate(spark, root).collect()}

    def key(r):
        if r["span_kind"] != "server":
            return None
        route = dict(r["attributes"] or []).get("http.route", "")
        return (r["timestamp"].replace(second=0, microsecond=0, tzinfo=None),
                r["service_name"], route)
    on_time, full = on_time_and_full(f"{root}/spans.parquet", key)
    for k, n in got.items():
        assert on_time[k] <= n <= full[k]


def test_live_error_rate_and_metric_bounds(spark):
    root = data_dir("odd")
    got = {(r.time.replace(tzinfo=None), r.service_name): (r.span_count, r.error_count,
                                                           r.error_rate)
           for r in jobs.live_error_rate(spark, root).collect()}
    on_time, full = on_time_and_full(
        f"{root}/spans.parquet",
        lambda r: (r["timestamp"].replace(second=0, microsecond=0, tzinfo=None),
                   r["service_name"]))
    for k, (n, errors, rate) in got.items():
        assert on_time[k] <= n <= full[k]
        assert rate == pytest.approx(errors / n * 100.0)
    metrics = {(r.timestamp.replace(tzinfo=None), r.metric_name, r.service_name, r.metric_type,
                tuple(sorted(r.attributes.items()))): r.value_count
               for r in jobs.live_metrics_5m(spark, root).collect()}

    def metric_key(r):
        t = r["timestamp"].replace(tzinfo=None)
        t = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
        return (t, r["metric_name"], r["service_name"], r["metric_type"],
                tuple(sorted(dict(r["attributes"] or []).items())))
    on_time, full = on_time_and_full(f"{root}/metric_points.parquet", metric_key)
    for k, n in metrics.items():
        assert on_time[k] <= n <= full[k]
    assert set(on_time) <= set(metrics)


def test_compaction_merges_rollup_partials(spark, tmp_dir):
    from tracelake import schemas
    from tracelake.plans import compaction
    from tracelake.plans.store import OwnedStore, list_partitions
    metrics = read_table(spark, data_dir("odd"), "metric_points")
    halves = metrics.randomSplit([0.5, 0.5], seed=11)
    store = OwnedStore(spark, f"{tmp_dir}/metrics_5m", schemas.METRICS_ROLLUP_DDL,
                       "timestamp", "month", schemas.STORES["metrics_5m"][2])
    partials = metric_ops.rollup_metrics(halves[0], "5 minutes").unionByName(
        metric_ops.rollup_metrics(halves[1], "5 minutes"))
    store.write(partials)
    month = list_partitions(spark, store.path, "month")[0]
    compacted = compaction.compact_partition(store, month, files=2,
                                             merge=metric_ops.merge_rollups)
    same(compacted, metric_ops.rollup_metrics(metrics, "5 minutes"))


@pytest.mark.parametrize("job, table, width", [
    (jobs.query_metrics_5m, "metrics_5m", "5 minutes"), (jobs.query_metrics_1h, "metrics_1h", "1 hour")])
def test_stored_tier_answers_without_raw_points(spark, tmp_dir, job, table, width):
    points = read_table(spark, data_dir("sf0.001"), "metric_points")
    tables.write_table(metric_ops.rollup_metrics(points, width), f"{tmp_dir}/{table}", "timestamp")
    name = jobs.busiest(points, "metric_name")
    start, end = points.selectExpr("min(timestamp)", "max(timestamp)").first()
    got = job(spark, f"{tmp_dir}/no-raw-points", name, stored=f"{tmp_dir}/{table}")
    expected = metric_ops.query_rollup_tier(metric_ops.rollup_metrics(points, width), name,
                                            start - dt.timedelta(hours=1), end)
    rows = spark_rows(expected)
    a, b = multiset_diff(spark_rows(got), rows)
    assert rows and not a and not b, (a, b)


def test_streamed_span_statistics_equal_one_pass(spark, tmp_dir):
    spans = read_table(spark, data_dir("odd"), "spans")
    spans.repartition(3).write.parquet(f"{tmp_dir}/landing")
    rollups.start_span_rollups(ingest.file_stream(spark, f"{tmp_dir}/landing", 1), f"{tmp_dir}/out").awaitTermination()
    found = rollups.read_span_stats(spark, f"{tmp_dir}/out")
    expected = span_stats.span_stats_hourly_sketch(spans)
    exact = [c for c in expected.columns if not c.startswith("p")]
    a, b = multiset_diff(spark_rows(found.select(*exact)), spark_rows(expected.select(*exact)))
    assert not a and not b, (a, b)
