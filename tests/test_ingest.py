"""Checkpointed ingest: stores equal the flattening, restarts add nothing."""

import json
import os

import pyarrow.parquet as pq

from compare import multiset_diff, spark_rows
from conftest import data_dir
from tracelake.operators import flatten
from tracelake.plans import jobs
from tracelake.schemas import LOGS_DDL, SPANS_DDL
from tracelake.sources.tables import read_table, table_path
from tracelake.streaming import ingest


def same(a_df, b_df):
    a, b = multiset_diff(spark_rows(a_df), spark_rows(b_df))
    assert not a and not b, (a, b)


def test_export_ingest_resumes_without_duplicates(spark, tmp_dir):
    root = data_dir("odd")
    source = table_path(root, "trace_exports")
    first = ingest.ingest_exports(spark, source, "traces", tmp_dir)
    count = first.count()
    again = ingest.ingest_exports(spark, source, "traces", tmp_dir)
    assert again.count() == count
    exports = read_table(spark, root, "trace_exports")
    same(again, flatten.flatten_traces(exports))
    same(ingest.read_rejects(spark, tmp_dir, "traces"), flatten.split_invalid_spans(exports))


def test_streams_share_a_store(spark, tmp_dir):
    root = data_dir("odd")
    rows = jobs.ingest_trace_exports(spark, root, tmp_dir).count()
    assert jobs.ingest_trace_exports(spark, root, tmp_dir).count() == rows
    # another stream starts from batch 0 as well, and replaces nothing
    paths = ingest.IngestPaths(tmp_dir, "second-source")
    source = ingest.file_stream(spark, table_path(root, "trace_exports"))
    ingest.start_export_ingest(source, "traces", paths).awaitTermination()
    stored = ingest.read_ingested(spark, paths.store("spans"), SPANS_DDL)
    assert rows > 0 and stored.count() == 2 * rows


def test_replayed_batch_overwrites_itself(spark, tmp_dir):
    exports = read_table(spark, data_dir("odd"), "log_exports")
    exploded = flatten.exploded_logs(exports)
    paths = ingest.IngestPaths(tmp_dir)
    for _ in range(2):  # the same batch id written twice, as after a failure
        ingest._store_signal_batch(exploded, "logs", paths, 5, "one-stream")
    same(ingest.read_ingested(spark, paths.store("log_records"), LOGS_DDL),
         flatten.flatten_logs(exports))


def py_log_rows(path):
    out = []
    for r in pq.read_table(path).to_pylist():
        text = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        if text == "":
            continue
        ts, level = r["observed_at"], "INFO"
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            import datetime as dt
            t = obj.get("time")
            try:
                ts = dt.datetime.strptime(str(t), "%Y-%m-%d %H:%M:%S").replace(
                    tzinfo=dt.timezone.utc) if isinstance(t, str) else ts
            except ValueError:
                pass
            lv = obj.get("level")
            level = lv.upper() if isinstance(lv, str) else ("INFO" if lv is None else
                                                            json.dumps(lv).upper())
        numbers = {"TRACE": 1, "DEBUG": 5, "INFO": 9, "WARN": 13, "ERROR": 17, "FATAL": 21}
        out.append((r["path"], r["offset"], ts, r["observed_at"], level,
                    numbers.get(level, 9), text, "string"))
    return out


def test_stream_resumes_across_landing_waves(spark, tmp_dir):
    exports = read_table(spark, data_dir("odd"), "trace_exports")
    first, second = exports.randomSplit([0.5, 0.5], seed=5)
    landing = f"{tmp_dir}/landing"
    out = f"{tmp_dir}/out"
    paths = ingest.IngestPaths(out)
    for wave, part in enumerate((first, second)):
        part.repartition(2).write.mode("append").parquet(landing)
        query = ingest.start_export_ingest(
            ingest.file_stream(spark, landing, max_files_per_trigger=1),
            "traces", paths)
        query.awaitTermination()
    stored = ingest.read_ingested(spark, paths.store("spans"), SPANS_DDL)
    same(stored, flatten.flatten_traces(exports))


def test_small_files_that_landed_together_share_a_batch(spark, tmp_dir):
    exports = read_table(spark, data_dir("odd"), "log_exports")
    exports.repartition(6).write.parquet(f"{tmp_dir}/log_exports.parquet")
    same(jobs.stream_ingest_logs(spark, tmp_dir, 0, None, f"{tmp_dir}/out"), flatten.flatten_logs(exports))
    assert os.listdir(f"{tmp_dir}/out/_checkpoints/ingest-logs/commits").count("0") == 1
    assert not os.path.exists(f"{tmp_dir}/out/_checkpoints/ingest-logs/commits/1")
