"""What ingest streams count, and the sizes of stored tables."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from tracelake.plans import jobs, store_sizes, tables
from tracelake.schemas import SPANS_DDL
from tracelake.sources.tables import read_store, read_table
from tracelake.streaming import ingest


def test_stream_counts_add_up_after_restarts_and_repeated_batches(spark, tmp_dir):
    root = data_dir("odd")
    found = jobs.stream_ingest_counts(spark, root, 1, tmp_dir, max_requests=50).collect()
    requests = {s: read_table(spark, root, f"{t}_exports") for s, t in (("traces", "trace"), ("logs", "log"), ("metrics", "metric"))}
    for signal, rows in requests.items():
        own = [r for r in found if r.signal == signal]
        expected = rows.groupBy("transport", F.date_trunc("HOUR", "received_at")).count().collect()
        assert {(r.transport, r.hour): r.requests for r in own} == {tuple(r[:2]): r[2] for r in expected}
        _, store, ddl, reject_ddl, _ = ingest.SIGNALS[signal]
        assert sum(r.stored for r in own) == ingest.read_ingested(spark, f"{tmp_dir}/{store}", ddl).count() > 0
        assert sum(r.rejected for r in own) == ingest.read_ingested(spark, f"{tmp_dir}/{store}_rejects", reject_ddl).count()
        assert all(r.received == r.stored + r.rejected for r in own)
    totals = jobs.received_counts(spark, root).groupBy("signal").agg(F.sum("received")).collect()
    assert {r[0]: r[1] for r in totals} == {s: sum(r.received for r in found if r.signal == s) for s in requests}


def test_sizes_are_those_of_the_files(spark, tmp_dir):
    spans = read_table(spark, data_dir("odd"), "spans")
    tables.write_table(spans, f"{tmp_dir}/spans", "timestamp", "day")
    found = {r.partition: r for r in store_sizes.partition_sizes(
        spark, {"spans": read_store(spark, f"{tmp_dir}/spans", f"{SPANS_DDL}, date date")}).collect()}
    rows = {r[0]: r[1] for r in spans.groupBy(F.date_format("timestamp", "yyyyMMdd")).count().collect()}
    assert {p: r.rows for p, r in found.items()} == rows
    for partition, r in found.items():
        folder = f"{tmp_dir}/spans/date={partition[:4]}-{partition[4:6]}-{partition[6:]}"
        files = [f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet")]
        assert (r.files, r.bytes_on_disk) == (len(files), sum(map(os.path.getsize, files)))
        assert r.compressed_bytes < r.bytes_on_disk and r.ratio == round(r.uncompressed_bytes / r.compressed_bytes, 2)
