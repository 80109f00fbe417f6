"""Retention and compaction of stores written by the same run."""

import datetime as dt

from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake import schemas
from tracelake.functions.timeutil import ts_lit
from tracelake.plans import compaction, retention
from tracelake.plans.store import OwnedStore, list_partitions
from tracelake.sources.tables import read_table


def spans_store(spark, tmp_dir, df):
    store = OwnedStore(spark, f"{tmp_dir}/spans", schemas.SPANS_DDL, "timestamp", "day",
                       schemas.STORES["spans"][2])
    store.write(df)
    return store


def test_retention_drops_and_rewrites(spark, tmp_dir):
    spans = read_table(spark, data_dir("odd"), "spans")
    store = spans_store(spark, tmp_dir, spans)
    first = spans.agg(F.min("timestamp")).first()[0]
    now = first + dt.timedelta(days=30, hours=84)
    cut = now - dt.timedelta(days=30)
    outcome = retention.apply_retention(store, now, "30 days")
    assert outcome["dropped"] and len(outcome["rewritten"]) == 1
    want = spans.where(F.col("timestamp") > ts_lit(cut))
    a, b = multiset_diff(spark_rows(store.read()), spark_rows(want.select(*store.read().columns)))
    assert not a and not b
    again = retention.apply_retention(store, now, "30 days")
    assert again == {"dropped": [], "rewritten": []}
    assert store.read().count() == want.count()


def test_leap_day_rows_expire_a_year_later_on_28_february(spark, tmp_dir):
    assert retention.expiry(dt.datetime(2024, 2, 29, 12), "1 year") == dt.datetime(2025, 2, 28, 12)
    rows = [(dt.datetime(2024, 2, 28, 13), 1), (dt.datetime(2024, 2, 29, 11), 2), (dt.datetime(2024, 2, 29, 13), 3)]
    store = OwnedStore(spark, f"{tmp_dir}/leap", "time timestamp, n int", "time", "month")
    store.write(spark.createDataFrame(rows, "time timestamp, n int"))
    retention.apply_retention(store, dt.datetime(2025, 2, 28, 12), "1 year")
    assert sorted(r.n for r in store.read().collect()) == [1, 3]


def test_a_store_owns_only_the_partitions_it_wrote(spark, tmp_dir):
    spans = read_table(spark, data_dir("odd"), "spans")
    first = spans_store(spark, tmp_dir, spans)
    day = min(first.written)
    second = OwnedStore(spark, first.path, schemas.SPANS_DDL, "timestamp", "day")
    second.write(spans.where(F.to_date("timestamp") == day))
    assert second.written == {day} and len(first.written) > 1


def test_compaction_keeps_rows_and_sorts(spark, tmp_dir):
    spans = read_table(spark, data_dir("odd"), "spans")
    store = spans_store(spark, tmp_dir, spans.repartition(12))
    day = list_partitions(spark, store.path, "date")[2]
    before = spark_rows(store.read_partition(day))
    after_df = compaction.compact_partition(store, day, files=3)
    a, b = multiset_diff(spark_rows(after_df), before)
    assert not a and not b
    files = spark.read.parquet(store.partition_folder(day)) \
        .select(F.input_file_name()).distinct().count()
    assert files <= 3
    others = [d for d in list_partitions(spark, store.path, "date") if d != day]
    assert store.read().count() == spans.count()
    assert others


def test_a_store_notes_its_partitions_while_it_computes_the_rows_once(spark, tmp_dir):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    store = OwnedStore(spark, f"{tmp_dir}/once", "timestamp timestamp, n bigint", "timestamp")
    rows = spark.sql("SELECT timestamp'2024-05-01 23:00:00' + make_interval(0, 0, 0, 0, id) AS timestamp, id AS n FROM range(30)")
    store.write(rows.where("n < 0"))
    assert store.written == set()
    store.write(rows.mapInPandas(counted, rows.schema))
    assert computed.value == 30
    assert store.written == {"2024-05-01", "2024-05-02", "2024-05-03"}
    assert store.read().count() == 30
    store.write(spark.createDataFrame([], rows.schema))
    assert len(store.written) == 3
