"""Upkeep of a lasting store by a later run, and batches cut by their number of requests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake.functions.timeutil import ts_lit
from tracelake.operators import flatten
from tracelake.plans import jobs
from tracelake.schemas import LOGS_DDL, SPANS_DDL
from tracelake.sources.tables import read_table, table_path
from tracelake.streaming import ingest, upkeep

NOW = dt.datetime(2025, 4, 5, 12, tzinfo=dt.timezone.utc)
TTL = "30 days"


def same(a_df, b_df):
    a, b = multiset_diff(spark_rows(a_df), spark_rows(b_df))
    assert not a and not b, (a, b)


def test_upkeep_expires_and_merges_while_receivers_write(spark, tmp_dir):
    root = data_dir("odd")
    exports = read_table(spark, root, "trace_exports")
    spans = flatten.flatten_traces(exports)
    live = spans.where(F.col("timestamp") + F.expr(f"INTERVAL {TTL}") > ts_lit(NOW))
    jobs.stream_ingest_traces(spark, root, 0, None, tmp_dir, max_requests=40)
    path = f"{tmp_dir}/spans"
    before = ingest.read_ingested(spark, path, SPANS_DDL)
    same(before, spans)
    report = {r.date: r for r in upkeep.maintain(spark, tmp_dir, "spans", NOW, TTL, files=2).collect()}
    assert sum(r.rows_before for r in report.values()) == spans.count()
    assert all((r.files_after <= 2) and (r.rows_after > 0) == (r.files_after > 0) for r in report.values())
    assert any(r.rows_after == 0 for r in report.values()) and live.count() > 0
    same(ingest.read_ingested(spark, path, SPANS_DDL), live)
    same(before, spans)  # a query that began before still has its files
    # a batch repeated after the run adds nothing, a second receiver's rows are added
    folders = upkeep._folders(spark.read.parquet(path))
    writer, last = max((w, b) for _, w, b in folders if not w.startswith("merged-"))
    part = [rows for i, rows in ingest.request_parts(exports, 40) if i == last & ((1 << ingest.PART_BITS) - 1)]
    ingest._store_signal_batch(flatten.exploded_spans(part[0]), "traces", ingest.IngestPaths(tmp_dir), last, writer)
    same(ingest.read_ingested(spark, path, SPANS_DDL), live)
    ingest.start_export_ingest(ingest.file_stream(spark, table_path(root, "trace_exports")), "traces",
                               ingest.IngestPaths(tmp_dir, "second")).awaitTermination()
    same(ingest.read_ingested(spark, path, SPANS_DDL), live.unionByName(spans))
    for _ in range(2):  # the second run has nothing left to do
        report = upkeep.maintain(spark, tmp_dir, "spans", NOW, TTL, files=2).collect()
        same(ingest.read_ingested(spark, path, SPANS_DDL), live.unionByName(live))
    assert all(r.rows_before == r.rows_after and r.files_after <= 2 for r in report)
    assert upkeep.superseded_folders(spark, tmp_dir, "spans").count() > 0


def test_upkeep_refuses_a_folder_that_ingest_has_not_written(spark, tmp_dir):
    read_table(spark, data_dir("odd"), "spans").write.parquet(f"{tmp_dir}/spans")
    with pytest.raises(PermissionError):
        upkeep.maintain(spark, tmp_dir, "spans", NOW, TTL)


def test_parts_hold_at_most_the_given_number_of_requests(spark):
    exports = read_table(spark, data_dir("odd"), "trace_exports").dropDuplicates(["request_id"])
    parts = ingest.request_parts(exports, 30)
    sizes = [rows.count() for _, rows in parts]
    assert max(sizes) <= 30 and sum(sizes) == exports.count() and [i for i, _ in parts] == list(range(len(parts)))
    assert len(ingest.request_parts(exports, 10 ** 6)) == 1


def test_parts_of_a_batch_are_stored_in_one_pass(spark, tmp_dir):
    source = table_path(data_dir("odd"), "log_exports")
    jobs_run = []
    for max_requests in (10 ** 6, 5):
        query = ingest.start_export_ingest(ingest.file_stream(spark, source), "logs",
                                           ingest.IngestPaths(f"{tmp_dir}/{max_requests}"), max_requests=max_requests)
        query.awaitTermination()
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))))
    folders = upkeep._folders(spark.read.parquet(f"{tmp_dir}/5/log_records"))
    parts = len({batch for _, _, batch in folders})
    assert parts > 16 and jobs_run[1] < jobs_run[0] + parts
