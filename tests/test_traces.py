"""Trace trees, sampling laws and sketch error bounds."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from tracelake.operators import span_stats, traces
from tracelake.sources.tables import read_table


def py_depths(rows):
    parent = {}
    for r in rows:
        parent.setdefault((r["trace_id"], r["span_id"]), r["parent_span_id"])
    out = {}
    for node in parent:
        cur, depth, seen = node, 0, {node}
        while (node[0], parent[cur]) in parent:
            cur = (node[0], parent[cur])
            depth += 1
            if cur in seen:
                break
            seen.add(cur)
        else:
            out[node] = (depth, cur[1], parent[cur] not in ("", None))
            continue
        out[node] = (None, None, False)
    return out


def test_tree_depth_matches_walk(spark):
    path = f"{data_dir('odd')}/spans.parquet"
    rows = pq.read_table(path, columns=["trace_id", "span_id", "parent_span_id"]).to_pylist()
    want = py_depths(rows)
    got = {(r.trace_id, r.span_id): (r.depth, r.top_id, r.orphan) for r in
           traces.trace_tree_depth(read_table(spark, data_dir("odd"), "spans")).collect()}
    assert got == want


def test_tree_depth_cycles_and_orphans(spark):
    # made-up spans: a chain, an orphan, a two-span cycle and a span hanging off it
    rows = [("t", "a", ""), ("t", "b", "a"), ("t", "c", "b"), ("t", "d", "zz"),
            ("t", "e", "f"), ("t", "f", "e"), ("t", "g", "e"), ("t", "h", None),
            ("u", "b", "a")]
    df = spark.createDataFrame(rows, "trace_id string, span_id string, parent_span_id string")
    got = {(r.trace_id, r.span_id): (r.depth, r.top_id, r.orphan)
           for r in traces.trace_tree_depth(df).collect()}
    assert got == py_depths([dict(zip(("trace_id", "span_id", "parent_span_id"), r))
                             for r in rows])
    assert got[("t", "c")] == (2, "a", False)
    assert got[("t", "d")] == (0, "d", True)
    assert got[("t", "g")] == (None, None, False)
    assert got[("u", "b")] == (0, "b", True)


def test_sample_traces_keeps_whole_traces(spark):
    spans = read_table(spark, data_dir("odd"), "spans")
    small = traces.sample_traces(spans, 0.1)
    large = traces.sample_traces(spans, 0.3)
    kept = {r.trace_id for r in small.select("trace_id").distinct().collect()}
    per_trace = dict(spans.groupBy("trace_id").count().collect())
    sampled = dict(small.groupBy("trace_id").count().collect())
    assert all(sampled[t] == per_trace[t] for t in kept)
    assert kept <= {r.trace_id for r in large.select("trace_id").distinct().collect()}
    for t in per_trace:
        tail = (t or "")[-15:]
        ok = len(t or "") >= 15 and all(c in "0123456789abcdefABCDEF" for c in tail)
        assert (t in kept) == (ok and int(tail, 16) < 0.1 * 2 ** 60)


def test_sample_rows_bounds_and_repeatability(spark):
    spans = read_table(spark, data_dir("sf0.01"), "spans")
    n, f = spans.count(), 0.1
    first = traces.sample_rows(spans, f, 7)
    count = first.count()
    assert abs(count - f * n) <= 5 * math.sqrt(n * f * (1 - f))
    assert sorted(map(tuple, first.select("trace_id", "span_id", "timestamp").collect())) == \
        sorted(map(tuple, traces.sample_rows(spans, f, 7)
                   .select("trace_id", "span_id", "timestamp").collect()))
    est = dict(traces.approx_span_counts(spans, f, 7).collect())
    true = dict(spans.groupBy("service_name").count().collect())
    for service, value in est.items():
        n_s = true[service]
        assert abs(value - n_s) <= 5 * math.sqrt(n_s * (1 - f) / f) + 1 / f


def rank_ok(values, p, estimate):
    n = len(values)
    below = sum(v < estimate for v in values)
    at_or_below = sum(v <= estimate for v in values)
    return below <= math.ceil((p + 0.01) * n) and at_or_below >= math.floor((p - 0.01) * n)


def test_sketch_percentiles_within_rank_error(spark):
    spans = read_table(spark, data_dir("sf0.1"), "spans")
    groups = defaultdict(list)
    table = pq.read_table(f"{data_dir('sf0.1')}/spans.parquet",
                          columns=["timestamp", "service_name", "span_name", "span_kind",
                                   "duration_ns"]).to_pylist()
    for r in table:
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        groups[(hour, r["service_name"], r["span_name"], r["span_kind"])].append(
            r["duration_ns"])
    # partial rows from three arbitrary splits, merged, must keep the bound
    parts = [spans.where(F.abs(F.hash("span_id")) % 3 == i) for i in range(3)]
    partials = parts[0]
    partial_rows = span_stats.span_stats_sketch_partials(partials)
    for p in parts[1:]:
        partial_rows = partial_rows.unionByName(span_stats.span_stats_sketch_partials(p))
    merged = span_stats.merge_span_stats_sketches(partial_rows).collect()
    assert len(merged) == len(groups)
    for r in merged:
        values = groups[(r.timestamp.replace(tzinfo=None), r.service_name, r.span_name,
                         r.span_kind)]
        assert r.call_count == len(values)
        assert r.min_duration_ns == min(values) and r.max_duration_ns == max(values)
        for name, p in (("p50_duration_ns", 0.5), ("p95_duration_ns", 0.95),
                        ("p99_duration_ns", 0.99)):
            assert rank_ok(values, p, getattr(r, name)), (r, name)


def test_service_stats_approx_within_rank_error(spark):
    spans = read_table(spark, data_dir("sf0.1"), "spans")
    rows = spans.select("service_name", "duration_ns").collect()
    values = defaultdict(list)
    for r in rows:
        values[r.service_name].append(r.duration_ns)
    now = spans.agg(F.max("timestamp")).first()[0]
    got = span_stats.service_stats_approx(spans, now, "30 days").collect()
    for r in got:
        assert r.span_count == len(values[r.service_name])
        assert rank_ok(values[r.service_name], 0.95, r.p95_duration_ns)


def test_attribute_cardinality_within_sketch_error(spark):
    spans = read_table(spark, data_dir("sf0.01"), "spans")
    exact = {}
    for r in spans.select("service_name", "attributes").collect():
        for k, v in (r.attributes or {}).items():
            rows, values = exact.setdefault((r.service_name, k), [0, set()])
            exact[(r.service_name, k)][0] = rows + 1
            values.add(v)
    got = traces.span_attribute_cardinality(spans).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, values = exact[(r.service_name, r.key)]
        assert r.rows == rows
        assert abs(r.approx_distinct_values - len(values)) <= max(2, 0.1 * len(values))


def test_self_time_counts_overlapping_children_once(spark):
    # (span, parent, start, end): parallel, outlasting, late and nested children
    rows = [("r", "", 0, 100), ("a", "r", 10, 40), ("b", "r", 20, 50), ("c", "r", 90, 130), ("d", "r", 200, 210),
            ("e", "a", 10, 40), ("f", "gone", 0, 5)]
    spans = spark.createDataFrame(
        [("t", s, p, "svc", s, a, b, b - a) for s, p, a, b in rows],
        "trace_id string, span_id string, parent_span_id string, service_name string, span_name string, "
        "start_time_ns long, end_time_ns long, duration_ns long")
    own = {}
    for span, _, start, end in rows:
        busy = {t for _, p, a, b in rows if p == span for t in range(max(a, start), min(b, end))}
        own[span] = end - start - len(busy)
    got = {r.span_name: r.self_duration_ns for r in traces.span_self_time(spans).collect()}
    assert got == own


def test_spans_below_a_cycle_have_no_depth(spark):
    rows = [("a", "b"), ("b", "a"), ("c", "b"), ("x", ""), ("y", "x"), ("z", "y"), ("o", "lost")]
    spans = spark.createDataFrame([("t", s, p) for s, p in rows], "trace_id string, span_id string, parent_span_id string")
    got = {r.span_id: (r.depth, r.orphan) for r in traces.trace_tree_depth(spans).collect()}
    assert got == {"a": (None, False), "b": (None, False), "c": (None, False), "x": (0, False), "y": (1, False),
                   "z": (2, False), "o": (0, True)}
