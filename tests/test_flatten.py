"""Flattening and validation of export requests against plain Python."""

import pytest

import brute
from compare import multiset_diff, norm, spark_rows
from conftest import data_dir
from tracelake.operators import flatten
from tracelake.schemas import LOGS_DDL, METRICS_DDL, SPANS_DDL, column_names
from tracelake.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def expected(rows, ddl):
    return [tuple(norm(r[c]) for c in column_names(ddl)) for r in rows]


def check(got_df, want):
    got = spark_rows(got_df)
    a, b = multiset_diff(got, want)
    assert len(got) == len(want) and not a and not b, (a, b)


@pytest.mark.parametrize("sf", SCALES)
def test_traces(spark, sf):
    path = f"{data_dir(sf)}/trace_exports.parquet"
    stored, rejected = brute.flatten_spans(brute.rows_of(path))
    exports = read_table(spark, data_dir(sf), "trace_exports")
    check(flatten.flatten_traces(exports), expected(stored, SPANS_DDL))
    check(flatten.split_invalid_spans(exports),
          expected(rejected, "request_id bigint, trace_id string, span_id string, reason string"))


@pytest.mark.parametrize("sf", SCALES)
def test_logs(spark, sf):
    path = f"{data_dir(sf)}/log_exports.parquet"
    stored, rejected = brute.flatten_logs(brute.rows_of(path))
    exports = read_table(spark, data_dir(sf), "log_exports")
    check(flatten.flatten_logs(exports), expected(stored, LOGS_DDL))
    check(flatten.split_invalid_logs(exports),
          expected(rejected, "request_id bigint, trace_id string, span_id string, reason string"))


@pytest.mark.parametrize("sf", SCALES)
def test_metrics(spark, sf):
    path = f"{data_dir(sf)}/metric_exports.parquet"
    stored, rejected = brute.flatten_metric_points(brute.rows_of(path))
    exports = read_table(spark, data_dir(sf), "metric_exports")
    check(flatten.flatten_metrics(exports), expected(stored, METRICS_DDL))
    check(flatten.split_invalid_metrics(exports),
          expected(rejected, "request_id bigint, metric_name string, reason string"))


def test_received_counts_add_up(spark):
    root = data_dir("odd")
    counts = {(r.signal, r.service_name): (r.received, r.stored) for r in
              flatten.received_counts(read_table(spark, root, "trace_exports"),
                                      read_table(spark, root, "log_exports"),
                                      read_table(spark, root, "metric_exports")).collect()}
    spans, span_rejects = brute.flatten_spans(brute.rows_of(f"{root}/trace_exports.parquet"))
    assert sum(v[1] for k, v in counts.items() if k[0] == "traces") == len(spans)
    assert sum(v[0] for k, v in counts.items() if k[0] == "traces") == \
        len(spans) + len(span_rejects)
    points, point_rejects = brute.flatten_metric_points(
        brute.rows_of(f"{root}/metric_exports.parquet"))
    assert sum(v[0] for k, v in counts.items() if k[0] == "metrics") == \
        len(points) + len(point_rejects)


@pytest.mark.parametrize("sf", SCALES)
def test_received_counts_equal_record_level_counts(spark, sf):
    from pyspark.sql import functions as F
    root = data_dir(sf)
    exports = {n: read_table(spark, root, n)
               for n in ("trace_exports", "log_exports", "metric_exports")}
    got = flatten.received_counts(exports["trace_exports"], exports["log_exports"],
                                  exports["metric_exports"])
    parts = [(flatten.exploded_spans(exports["trace_exports"]), "traces"),
             (flatten.exploded_logs(exports["log_exports"]), "logs"),
             (flatten.exploded_metric_points(exports["metric_exports"]), "metrics")]
    want = None
    for df, signal in parts:
        c = df.groupBy("service_name").agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("reason").isNull()).alias("stored")) \
            .select(F.lit(signal).alias("signal"), "service_name", "received", "stored")
        want = c if want is None else want.unionByName(c)
    check(got, spark_rows(want))


def test_number_text_is_plain_up_to_sixteen_digits(spark):
    from tracelake.functions.columns import double_text

    values = [12345678.9, -12345678.9, 10000000.0, 123456789012345.6, 1e15, 1e16, 1e-05, 0.5, 3.0]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v").alias("t")).collect()
    assert {r.v: r.t for r in got} == {v: repr(v) for v in values}
