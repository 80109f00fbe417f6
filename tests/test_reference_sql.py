"""Each job against the plain SQL that states what it returns."""

import duckdb
import pytest

from compare import duck_rows, multiset_diff, spark_rows
from conftest import data_dir
from tracelake.plans import jobs
from tracelake.plans.reference_sql import available, reference_sql

TABLES = ["spans", "log_records", "metric_points", "query_log", "store_parts"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_dir(request.param) if request.param != "odd" else data_dir("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, tables, name):
    root, con = tables
    result = getattr(jobs, name)(spark, root)
    got = spark_rows(result)
    want = duck_rows(con, reference_sql(name))
    assert len(got) == len(want), (name, len(got), len(want))
    only_spark, only_sql = multiset_diff(got, want)
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
