"""Live windows after a stop and a start from the checkpoint; the rows are made up."""

import pytest

from compare import multiset_diff, spark_rows
from tracelake.streaming import ingest, live


@pytest.mark.parametrize("op", sorted(live.LIVE))
def test_a_restart_counts_every_row_once(spark, tmp_dir, op):
    rows = spark.range(240).selectExpr(
        "id", "timestamp'2025-03-03 10:00:00' + make_dt_interval(0, 0, 0, id * 5) AS timestamp", "concat('shop-', id % 2) AS service_name",
        "IF(id % 3 = 0, 'error', 'ok') AS status_code", "'server' AS span_kind", "map('http.route', '/a') AS attributes",
        "'queue' AS metric_name", "'gauge' AS metric_type", "CAST(id AS double) AS value")
    landing = f"{tmp_dir}/landing"
    # The second wave continues a window that the first has begun, and repeats none of its rows.
    for wave in ("id < 130", "id >= 130"):
        rows.where(wave).coalesce(1).write.mode("append").parquet(landing)
        stream = ingest.file_stream(spark, landing)
        live.start_live(stream, op, f"{tmp_dir}/windows", f"{tmp_dir}/checkpoint").awaitTermination()
    expected = live.LIVE[op][0](rows)
    found = live.read_live(spark, f"{tmp_dir}/windows", op, expected.schema)
    a, b = multiset_diff(spark_rows(found), spark_rows(expected))
    assert not a and not b, (a, b)
