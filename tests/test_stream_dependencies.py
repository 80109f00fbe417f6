"""Dependencies from streamed spans equal those of one pass, whatever the batches."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tracelake.operators import traces
from tracelake.plans import jobs
from tracelake.sources.tables import read_table
from tracelake.streaming import dependencies, ingest

EXACT = ["timestamp", "parent_service", "child_service", "call_count", "error_count", "avg_duration_ns"]


@pytest.mark.parametrize("batches", [1, 5])
def test_batches_and_restarts_change_nothing(spark, tmp_dir, batches):
    spans = read_table(spark, data_dir("odd"), "spans")
    # children first: most parents arrive in a later batch
    order = F.pmod(F.xxhash64("span_id", "parent_span_id"), F.lit(batches))
    for number in range(batches):
        spans.where(order == number).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
        if number % 2 == 0:
            dependencies.start_dependencies(ingest.file_stream(spark, f"{tmp_dir}/landing", 1), f"{tmp_dir}/out").awaitTermination()
    dependencies.start_dependencies(ingest.file_stream(spark, f"{tmp_dir}/landing", 1), f"{tmp_dir}/out").awaitTermination()
    found = dependencies.read_dependencies(spark, f"{tmp_dir}/out")
    expected = traces.service_dependencies_hourly(spans)
    assert Counter(found.select(*EXACT).collect()) == Counter(expected.select(*EXACT).collect())
    assert found.where("p95_duration_ns > p99_duration_ns").count() == 0 < found.count()


def test_small_files_that_landed_together_share_a_batch(spark, tmp_dir):
    spans = read_table(spark, data_dir("odd"), "spans")
    spans.repartition(5).write.parquet(f"{tmp_dir}/spans.parquet")
    found = jobs.stream_service_dependencies(spark, tmp_dir, 0, f"{tmp_dir}/out")
    assert Counter(found.select(*EXACT).collect()) == Counter(traces.service_dependencies_hourly(spans).select(*EXACT).collect())
    assert os.path.exists(f"{tmp_dir}/out/_checkpoints/dependencies/commits/0")
    assert not os.path.exists(f"{tmp_dir}/out/_checkpoints/dependencies/commits/1")
