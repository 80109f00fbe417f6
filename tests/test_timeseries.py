"""Counter rates and histogram quantiles against plain-Python versions."""

import bisect
import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from compare import multiset_diff, norm, spark_rows
from conftest import data_dir
from tracelake.operators import timeseries
from tracelake.sources.tables import read_table

START = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
END = dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc)
STEP = 300 * 10 ** 9
RANGE = 300 * 10 ** 9


def ns(t):
    return int(t.timestamp()) * 10 ** 9


def points(sf, metric):
    rows = pq.read_table(f"{data_dir(sf)}/metric_points.parquet").to_pylist()
    out = []
    for r in rows:
        if r["metric_name"] == metric:
            r["attributes"] = dict(r["attributes"] or [])
            out.append(r)
    return out


def series_samples(rows, value_of):
    out = defaultdict(set)
    for r in rows:
        key = (r["service_name"], r["metric_type"], tuple(sorted(r["attributes"].items())))
        out[key].add((r["timestamp_ns"], value_of(r)))
    return {k: sorted(v) for k, v in out.items()}


def window_rate(samples, t):
    times = [s[0] for s in samples]
    lo = bisect.bisect_right(times, t - RANGE)
    hi = bisect.bisect_right(times, t)
    win = samples[lo:hi]
    if len({s[0] for s in win}) < 2:
        return None
    inc = sum((b[1] - a[1]) if b[1] >= a[1] else b[1] for a, b in zip(win, win[1:]))
    first, last = win[0][0], win[-1][0]
    sampled = (last - first) / 1e9
    gap = sampled / (len(win) - 1)
    to_start = (first - (t - RANGE)) / 1e9
    if to_start >= gap * 1.1:
        to_start = gap / 2
    if win[0][1] > 0 and inc > 0:
        to_start = min(to_start, sampled * win[0][1] / inc)
    to_end = (t - last) / 1e9
    if to_end >= gap * 1.1:
        to_end = gap / 2
    return inc * (sampled + to_start + to_end) / sampled / (RANGE / 1e9)


def grid():
    t, out = ns(START), []
    while t <= ns(END):
        out.append(t)
        t += STEP
    return out


def py_counter_rate(rows):
    result = []
    for key, samples in series_samples(rows, lambda r: r["value"]).items():
        for t in grid():
            rate = window_rate(samples, t)
            if rate is not None:
                result.append((key, t, rate))
    return result


def as_rows(result):
    return [(norm(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t // 1000)),
             key[0], norm(dict(key[2])), norm(v)) for key, t, v in result]


def test_counter_rate(spark):
    metric = "api_requests_total"
    got = timeseries.counter_rate(read_table(spark, data_dir("sf0.1"), "metric_points"),
                                  metric, START, END, "5 minutes", "5 minutes")
    want = as_rows(py_counter_rate(points("sf0.1", metric)))
    rows = spark_rows(got)
    assert len(want) > 100
    a, b = multiset_diff(rows, want)
    assert len(rows) == len(want) and not a and not b, (a, b)


def py_bucket_quantile(counts, bounds, q):
    total = sum(counts)
    if not total:
        return None
    rank = q * total
    cum = 0.0
    for i, c in enumerate(counts):
        if cum + c >= rank:
            if i >= len(bounds):
                return bounds[-1] if bounds else None
            lower = bounds[i - 1] if i > 0 else 0.0
            return lower + (bounds[i] - lower) * (rank - cum) / c
        cum += c
    return None


def test_counter_rate_of_matching_series(spark):
    metrics = read_table(spark, data_dir("sf0.1"), "metric_points")
    name = "api_requests_total"
    every = spark_rows(timeseries.counter_rate(metrics, name, START, END, "1 hour", "1 hour"))
    attributes = next(r[2] for r in every if r[2])
    key, value = next(iter(dict(attributes).items()))
    got = spark_rows(timeseries.counter_rate(metrics, name, START, END, "1 hour", "1 hour",
                                             {key: value}))
    expected = [r for r in every if dict(r[2]).get(key) == value]
    a, b = multiset_diff(got, expected)
    assert expected and not a and not b, (a, b)


@pytest.mark.parametrize("q", [0.5, 0.95, 0.99])
def test_histogram_quantile(spark, q):
    metric = "api_request_seconds"
    got = timeseries.histogram_quantile(read_table(spark, data_dir("sf0.1"), "metric_points"),
                                        metric, q)
    want = [(norm(r["timestamp"]), r["service_name"], norm(r["attributes"]), q,
             norm(py_bucket_quantile(r["bucket_counts"], r["explicit_bounds"], q)))
            for r in points("sf0.1", metric) if r["metric_type"] == "histogram"]
    a, b = multiset_diff(spark_rows(got), want)
    assert not a and not b, (a, b)


def test_latency_quantile_over_rate(spark):
    metric, q = "api_request_seconds", 0.95
    got = timeseries.latency_quantile_over_rate(
        read_table(spark, data_dir("sf0.1"), "metric_points"), metric, q, START, END,
        "5 minutes", "5 minutes")
    rows = [r for r in points("sf0.1", metric) if r["metric_type"] == "histogram"]
    bounds = {}
    per_bucket = defaultdict(list)
    for r in rows:
        key = (r["service_name"], r["metric_type"], tuple(sorted(r["attributes"].items())))
        bounds[key] = max(bounds.get(key, []), list(r["explicit_bounds"]))
        for i, c in enumerate(r["bucket_counts"]):
            per_bucket[(key, i)].append((r["timestamp_ns"], float(c), tuple(r["bucket_counts"])))
    want = []
    for key in bounds:
        buckets = sorted(i for k, i in per_bucket if k == key)
        for t in grid():
            rates = []
            for i in buckets:
                samples = sorted({(s[0], s[1]) for s in per_bucket[(key, i)]})
                rate = window_rate(samples, t)
                if rate is not None:
                    rates.append(rate)
            if rates:
                want.append((key, t, py_bucket_quantile(rates, bounds[key], q)))
    a, b = multiset_diff(spark_rows(got), as_rows(want))
    assert not a and not b, (a, b)


def test_success_rate(spark):
    metrics = read_table(spark, data_dir("sf0.1"), "metric_points")
    got = timeseries.success_rate(metrics, START, END, "5 minutes", "5 minutes")
    total = {(k, t): v for k, t, v in py_counter_rate(points("sf0.1", "api_requests_total"))}
    errors = {((k[0], k[2]), t): v
              for k, t, v in py_counter_rate(points("sf0.1", "api_request_errors_total"))}
    want = []
    for (k, t), v in total.items():
        e = errors.get(((k[0], k[2]), t))
        if e is not None:
            want.append((k, t, None if v == 0 else (v - e) / v * 100.0))
    rows = spark_rows(got)
    a, b = multiset_diff(rows, as_rows(want))
    assert not a and not b, (a, b)
