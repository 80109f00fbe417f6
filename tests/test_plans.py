"""Physical plans: pruning and pushdown reach the scan; no Python on query paths."""

import contextlib
import datetime as dt
import io

import pytest

from conftest import data_dir
from tracelake.operators import span_stats, traces
from tracelake.plans import jobs
from tracelake.sources.tables import read_table

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                    "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_stats_scan_reads_only_needed_columns(spark):
    spans = read_table(spark, data_dir("odd"), "spans")
    plan = plan_of(span_stats.top_services(spans, dt.datetime(2025, 3, 10), "7 days"))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "service_name" in read_schema and "timestamp" in read_schema
    assert "attributes" not in read_schema and "events" not in read_schema


def test_trace_joins_use_composite_keys(spark):
    spans = read_table(spark, data_dir("odd"), "spans")
    plan = plan_of(traces.dependency_edges(spans))
    keys = [line for line in plan.splitlines() if line.startswith(("Left keys", "Right keys"))]
    assert keys and all("trace_id" in line and "span_id" in line for line in keys)


@pytest.mark.parametrize("name", ["service_stats", "search_logs_text", "trace_index",
                                  "counter_rate", "latency_quantile_over_rate", "flatten_traces",
                                  "parse_otlp_json_spans", "log_errors_hourly",
                                  "critical_path", "error_traces_with_logs", "export_otlp_json"])
def test_no_python_on_query_paths(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert not any(op in plan for op in PYTHON_OPERATORS), name
