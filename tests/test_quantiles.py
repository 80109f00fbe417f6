"""Exact percentiles: the range-partitioned path equals Spark's percentile."""

from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake.functions.quantiles import aggregate_with_percentiles, exact_percentiles
from tracelake.sources.tables import read_table

PROBS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def builtin(df, keys):
    pct = F.percentile("duration_ns", F.array(*[F.lit(p) for p in PROBS.values()]))
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
    return out.select(*keys, "n", *[F.col("p")[i].alias(k) for i, k in enumerate(PROBS)])


def test_rank_selection_equals_builtin(spark):
    spans = read_table(spark, data_dir("sf0.01"), "spans")
    got = exact_percentiles(spans, ["service_name"], "duration_ns", PROBS)
    want = builtin(spans, ["service_name"]).drop("n")
    a, b = multiset_diff(spark_rows(got), spark_rows(want))
    assert not a and not b


def test_groups_split_over_many_ranges(spark):
    spans = read_table(spark, data_dir("odd"), "spans")
    keys = ["service_name", "span_kind"]
    # 40 ranges split every busy group
    got = aggregate_with_percentiles(spans, keys, "duration_ns", PROBS,
                                     [F.count(F.lit(1)).alias("n")], num_partitions=40)
    want = builtin(spans, keys)
    rows = spark_rows(got)
    assert len(rows) == spans.select(*keys).distinct().count()
    a, b = multiset_diff(rows, spark_rows(want))
    assert not a and not b


def test_single_value_and_null_groups(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", None), ("b", None), (None, 1), (None, 3)],
        "service_name string, duration_ns bigint")
    got = {r[0]: r[1] for r in exact_percentiles(df, ["service_name"], "duration_ns",
                                                 {"p50": 0.5}).collect()}
    assert got == {"a": 5.0, None: 2.0}


def test_other_aggregates_keep_groups_without_values(spark):
    df = spark.createDataFrame([("a", 5), ("a", None), ("b", None)], "service_name string, duration_ns bigint")
    got = aggregate_with_percentiles(df, ["service_name"], "duration_ns", {"p50": 0.5},
                                     [F.count(F.lit(1)).alias("n")]).collect()
    assert {tuple(r) for r in got} == {("a", 2, 5.0), ("b", 1, None)}
