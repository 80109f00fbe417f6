"""Shared stores, retention previews and service dashboards."""

import datetime as dt

from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake.operators import flatten, service_dashboards
from tracelake.plans import jobs, retention
from tracelake.sources.tables import read_table


def test_receivers_share_a_store_and_a_second_run_adds_nothing(spark):
    root = data_dir("odd")
    want = None
    for signal, table in (("traces", "trace_exports"), ("logs", "log_exports"), ("metrics", "metric_exports")):
        rows = getattr(flatten, f"flatten_{signal}")(read_table(spark, root, table))
        counts = rows.groupBy(F.lit(signal), F.to_date("timestamp"), "service_name").count()
        want = counts if want is None else want.union(counts)
    only_stored, only_sent = multiset_diff(spark_rows(jobs.shared_store_ingest(spark, root)), spark_rows(want))
    assert not only_stored and not only_sent


def test_retention_preview_tells_what_retention_removes(spark):
    root, now = data_dir("odd"), dt.datetime(2026, 3, 6, 12, tzinfo=dt.timezone.utc)
    preview = {(r.table_name, r.partition): r for r in jobs.retention_preview(spark, root, now).collect()}
    stores = jobs._owned_stores(spark, root)

    def rows():
        return {(names.get(name, name), r[0]): r[1] for name, store in stores.items()
                for r in store.read().groupBy(F.date_format(store.time_col, "yyyyMMdd" if store.granularity == "day" else "yyyyMM")).count().collect()}

    names = {"log_records": "logs", "metric_points": "metrics"}
    before = rows()
    retention.apply_retention_all(stores, now)
    after = rows()
    assert {k: n - after.get(k, 0) for k, n in before.items() if n != after.get(k, 0)} == {k: r.expired_rows for k, r in preview.items()}
    assert all((r.action == "drop") == (k not in after) and r.total_rows == before[k] for k, r in preview.items())
    assert {r.action for r in preview.values()} == {"drop", "rewrite"}


def test_dashboard_panels_from_a_few_samples(spark):
    rows = []
    for minute in range(6):  # one sample a minute; the values are made up for the test
        at = dt.datetime(2025, 3, 3, 0, minute, tzinfo=dt.timezone.utc)
        rows += [(at, "a", "storage_writes_total", {"table": "spans", "status": "success"}, 60.0 * minute),
                 (at, "a", "query_duration_seconds_count", {"query_type": "x"}, 120.0 * minute),
                 (at, "a", "query_errors_total", {"query_type": "x"}, 30.0 * minute),
                 (at, "a", "queue_size", {"signal_type": "logs"}, float(minute)),
                 (at, "a", "queue_size", {"signal_type": "logs"}, float(minute) - 1)]
        for le, n in (("0.5", 30), ("1.0", 60), ("+Inf", 120)):
            rows.append((at, "a", "query_duration_seconds_bucket", {"query_type": "x", "le": le}, float(n * minute)))
    samples = spark.createDataFrame(rows, "timestamp timestamp, instance string, metric_name string, labels map<string,string>, value double")
    found = {(r.panel, r.ts.minute): r.value for r in service_dashboards.collector_dashboards(samples).collect()}
    at_five = {panel: round(value, 6) for (panel, minute), value in found.items() if minute == 5}
    assert at_five == {"writes_ok": 1.0, "queries": 2.0, "query_errors": 0.5, "query_success_pct": 75.0, "queue": 5.0,
                       "query_p50": 1.0, "query_p95": 1.0, "query_p99": 1.0}
    assert ("queries", 0) not in found and found["queue", 0] == 0.0


def test_dashboard_quantiles_look_up_each_bucket_once(spark):
    samples = read_table(spark, data_dir("odd"), "scrape_samples")
    plan = service_dashboards.collector_dashboards(samples)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(buckets") == 2
