"""Search and metric-query parameter rules on small made-up rows."""

import datetime as dt

import pytest

from tracelake.operators import metrics as metric_ops

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, 12, 0, tzinfo=UTC)

LOG_DDL = ("timestamp timestamp, timestamp_ns bigint, severity_text string, body string, "
           "service_name string, trace_id string, span_id string, attributes map<string,string>")


@pytest.fixture
def logs(spark):
    # made-up log bodies exercising wildcard and escape characters
    rows = [
        (T0, 1, "ERROR", "disk 100% full", "cart", "t1", "s1", {"k": "v"}),
        (T0, 2, "error", "disk 100 full", "cart", "t1", "s2", None),
        (T0 + dt.timedelta(minutes=1), 3, "ERROR ", "a_b and a\\b", "CART", "t2", "s3", {"k": "w"}),
        (T0 + dt.timedelta(minutes=2), 4, "WARN", "line one\nline two timeout", "cart ", "t3", "",
         {"k": "v", "x": "y"}),
        (T0 + dt.timedelta(hours=2), 5, "ERROR", "late", "cart", "", "", {}),
    ]
    return spark.createDataFrame(rows, LOG_DDL)


def bodies(df):
    return sorted(r.body for r in df.collect())


def test_tier_choice_boundaries():
    now = dt.datetime(2025, 6, 1, tzinfo=UTC)
    assert metric_ops.choose_tier(now - dt.timedelta(days=30), now) == "raw"
    assert metric_ops.choose_tier(now - dt.timedelta(days=30, seconds=1), now) == "5m"
    assert metric_ops.choose_tier(now - dt.timedelta(days=90), now) == "5m"
    assert metric_ops.choose_tier(now - dt.timedelta(days=90, seconds=1), now) == "1h"


def test_unknown_aggregation_is_refused(spark):
    df = spark.createDataFrame([], "timestamp timestamp, metric_name string, "
                                   "service_name string, value double")
    with pytest.raises(ValueError):
        metric_ops.query_metrics_raw(df, "m", T0, T0, aggregation="median")
