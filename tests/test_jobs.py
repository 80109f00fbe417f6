"""Runnable jobs: ad-hoc SQL and the streaming ingest jobs with restarts."""

import datetime as dt

from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake.operators import flatten, traces
from tracelake.plans import jobs
from tracelake.sources.tables import read_table


def same(a_df, b_df):
    a, b = multiset_diff(spark_rows(a_df), spark_rows(b_df))
    assert not a and not b, (a, b)


def test_adhoc_sql_with_parameters(spark):
    root = data_dir("odd")
    spans = read_table(spark, root, "spans")
    start = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    got = jobs.adhoc_sql(spark, root, args={"start": start, "min_calls": 2},
                         query=jobs.adhoc.EXAMPLE_QUERY)
    index = traces.trace_index(spans).select("trace_id", "span_count")
    want = (spans.where(F.col("timestamp") >= F.lit(start))
            .join(index, "trace_id")
            .groupBy("service_name")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status_code") == "error")
                 .alias("errors"), F.max("span_count").alias("largest_trace"))
            .where(F.col("calls") >= 2))
    same(got, want)
    assert got.count() > 0


def test_compacting_a_rollup_month_merges_partials(spark):
    from tracelake.operators import metrics as metric_ops
    root = data_dir("odd")
    got = jobs.compact_partition(spark, root, table="metrics_5m")
    metrics = read_table(spark, root, "metric_points")
    months = {r.timestamp.strftime("%Y-%m") for r in got.select("timestamp").collect()}
    want = metric_ops.rollup_metrics(metrics, "5 minutes").where(
        F.date_format("timestamp", "yyyy-MM").isin(sorted(months)))
    same(got, want)
