"""Trace-level operators: the trace index, dependency edges, trace trees,
nested events and links, de-duplication and trace sampling.

One trace may hold a large share of all spans and run for days. Grouping by
``trace_id`` is done with partial aggregation (bounded buffers: counts,
extremes, a set of service names, one root candidate), and parent/child
joins use the composite key (trace_id, span_id) so a hot trace spreads over
all tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.quantiles import aggregate_with_percentiles
from tracelake.session import checkpoint_root
from tracelake.functions.timeutil import bucket_start, time_filter


def is_root():
    """Roots have an empty or NULL parent id."""
    return F.col("parent_span_id").isNull() | (F.col("parent_span_id") == "")


def is_error():
    return F.col("status_code") == "error"


def _root_candidate():
    """The earliest root span (by start ns, then span id) of a group."""
    return F.min(F.when(is_root(), F.struct(
        F.col("start_time_ns").alias("start_ns"), F.col("span_id").alias("span_id"),
        F.col("service_name").alias("service_name"), F.col("span_name").alias("span_name"))))


def trace_index_partials(spans: DataFrame, extra_keys: list | None = None) -> DataFrame:
    """Per trace (and optional extra keys): the index columns plus the chosen
    root's start time and span id, which make partial rows mergeable."""
    keys = ["trace_id"] + list(extra_keys or [])
    return spans.groupBy(*keys).agg(
        F.min("start_time").alias("min_timestamp"),
        F.max("end_time").alias("max_timestamp"),
        F.array_sort(F.collect_set("service_name")).alias("service_names"),
        _root_candidate().alias("root"),
        F.max("duration_ns").alias("duration_ns"),
        F.count(F.lit(1)).alias("span_count"),
        F.bool_or(is_error()).alias("has_errors"))


def _finish_index(df: DataFrame) -> DataFrame:
    return df.select(
        "trace_id", "min_timestamp", "max_timestamp", "service_names",
        F.coalesce(F.col("root.service_name"), F.lit("")).alias("root_service_name"),
        F.coalesce(F.col("root.span_name"), F.lit("")).alias("root_span_name"),
        "duration_ns", "span_count", "has_errors")


def trace_index(spans: DataFrame) -> DataFrame:
    """One row per trace: time bounds, sorted services, earliest root (or ''),
    longest span, span count (repeats counted) and an error flag."""
    return _finish_index(trace_index_partials(spans))


def merge_trace_index_partials(partials: DataFrame) -> DataFrame:
    """Merge partial index rows (with their ``root`` struct) per trace.

    Service names are merged as a set from exploded rows, so a trace written
    by many batches never gathers one list per batch.
    """
    merged = partials.groupBy("trace_id").agg(
        F.min("min_timestamp").alias("min_timestamp"),
        F.max("max_timestamp").alias("max_timestamp"),
        F.min("root").alias("root"),
        F.max("duration_ns").alias("duration_ns"),
        F.sum("span_count").alias("span_count"),
        F.bool_or("has_errors").alias("has_errors"))
    services = (partials.select("trace_id", F.explode("service_names").alias("_svc"))
                .groupBy("trace_id")
                .agg(F.array_sort(F.collect_set("_svc")).alias("service_names")))
    out = merged.join(services, "trace_id", "left").withColumn(
        "service_names", F.coalesce("service_names", F.array().cast("array<string>")))
    return _finish_index(out)


def merge_trace_index(spans: DataFrame) -> DataFrame:
    """Build per-UTC-day partial index rows, then merge them per trace: the
    result equals :func:`trace_index` over all spans."""
    daily = trace_index_partials(spans.withColumn("_day", F.to_date("timestamp")), ["_day"])
    return merge_trace_index_partials(daily.drop("_day"))


def slowest_traces(spans: DataFrame, start, end, k: int = 20) -> DataFrame:
    """The k traces started in [start, end] with the longest span."""
    index = time_filter(trace_index(spans), "min_timestamp", start, end)
    return (index.orderBy(F.desc("duration_ns"), F.asc("trace_id")).limit(k)
            .select("trace_id", "duration_ns", "root_service_name", "root_span_name",
                    "span_count", "has_errors"))


def error_traces_with_logs(spans: DataFrame, logs: DataFrame, start, end) -> DataFrame:
    """Traces with error spans in [start, end]: their error span count, root
    service and the number of (error) logs carrying their trace id.

    Roots and logs are first reduced to the failed traces (a semi-join on
    trace_id, broadcast when the set of failed traces is small) and then
    aggregated to one row per trace, so the final joins are one-to-one and a
    hot trace is combined map-side like any other.
    """
    errors = (time_filter(spans, "timestamp", start, end).where(is_error())
              .groupBy("trace_id").agg(F.count(F.lit(1)).alias("error_span_count")))
    failed = errors.select("trace_id")
    roots = (spans.where(is_root()).join(failed, "trace_id", "left_semi")
             .groupBy("trace_id").agg(_root_candidate().alias("root")))
    log_counts = (logs.join(failed, "trace_id", "left_semi")
                  .groupBy("trace_id").agg(
                      F.count(F.lit(1)).alias("log_count"),
                      F.count_if(F.col("severity_number") >= 17).alias("error_log_count")))
    return (errors.join(roots, "trace_id", "left").join(log_counts, "trace_id", "left")
            .select("trace_id",
                    F.coalesce(F.col("root.service_name"), F.lit("")).alias("root_service_name"),
                    "error_span_count",
                    F.coalesce("log_count", F.lit(0)).cast("long").alias("log_count"),
                    F.coalesce("error_log_count", F.lit(0)).cast("long")
                    .alias("error_log_count")))


def dependency_edges(spans: DataFrame, start=None, end=None) -> DataFrame:
    """Parent -> child span pairs across services, for children in [start, end].

    Parents are de-duplicated on (trace_id, span_id); every stored child row
    counts. Children whose parent was never stored and same-service pairs are
    left out.
    """
    parents = (spans.select("trace_id", "span_id", F.col("service_name").alias("parent_service"))
               .dropDuplicates(["trace_id", "span_id"]))
    children = (time_filter(spans, "timestamp", start, end).where(~is_root())
                .select("trace_id", F.col("parent_span_id").alias("span_id"), "timestamp",
                        F.col("service_name").alias("child_service"), "duration_ns",
                        "status_code"))
    edges = children.join(parents, ["trace_id", "span_id"])
    return edges.where(~F.col("parent_service").eqNullSafe(F.col("child_service")))


def service_dependencies_hourly(spans: DataFrame, exact: bool = True) -> DataFrame:
    """Hourly parent -> child service edges: calls, errors and the child's
    average, p95 and p99 duration. Without ``exact`` the percentiles are
    approximate and nothing runs before the result is asked for."""
    keys = ["timestamp", "parent_service", "child_service"]
    edges = dependency_edges(spans).select(
        bucket_start("timestamp", "1 hour").alias("timestamp"), "parent_service",
        "child_service", "duration_ns", "status_code")
    probs = {"p95_duration_ns": 0.95, "p99_duration_ns": 0.99}
    aggs = [F.count(F.lit(1)).alias("call_count"),
            F.count_if(is_error()).alias("error_count"),
            F.avg("duration_ns").alias("avg_duration_ns")]
    if exact:
        stats = aggregate_with_percentiles(edges, keys, "duration_ns", probs, aggs)
    else:
        stats = edges.groupBy(*keys).agg(*aggs, *[
            F.percentile_approx("duration_ns", p).cast("double").alias(name) for name, p in probs.items()])
    return stats.select(
        *keys, "call_count", "error_count", "avg_duration_ns", "p95_duration_ns",
        "p99_duration_ns")


def service_map(spans: DataFrame, start, end) -> DataFrame:
    """Service dependency map over [start, end] of the child's timestamp."""
    keys = ["parent_service", "child_service"]
    edges = dependency_edges(spans, start, end).select(
        *keys, "duration_ns", "status_code")
    stats = aggregate_with_percentiles(
        edges, keys, "duration_ns", {"p95_duration_ns": 0.95},
        [F.count(F.lit(1)).alias("call_count"),
         F.count_if(is_error()).alias("error_count"),
         F.avg("duration_ns").alias("avg_duration_ns")])
    return stats.select(
        *keys, "call_count", "error_count",
        (F.col("error_count") / F.col("call_count") * 100.0).alias("error_pct"),
        "avg_duration_ns", "p95_duration_ns")


def span_events_flat(spans: DataFrame) -> DataFrame:
    """One row per span event with its span's ids and service."""
    return (spans.select("trace_id", "span_id", "service_name",
                         F.explode("events").alias("e"))
            .select("trace_id", "span_id", "service_name",
                    F.col("e.timestamp").alias("event_time"),
                    F.col("e.name").alias("event_name"),
                    F.col("e.attributes").alias("event_attributes")))


def span_links_flat(spans: DataFrame) -> DataFrame:
    """One row per span link, flagged when the linked span is stored.

    Only the linked ids are looked up: the (usually small) set of distinct
    link targets is joined with the span ids, so the stored spans are scanned
    but not shuffled when that set is small enough to broadcast.
    """
    links = (spans.select("trace_id", "span_id", F.explode("links").alias("l"))
             .select("trace_id", "span_id",
                     F.col("l.trace_id").alias("linked_trace_id"),
                     F.col("l.span_id").alias("linked_span_id"),
                     F.col("l.trace_state").alias("trace_state")))
    targets = links.select("linked_trace_id", "linked_span_id").distinct()
    found = (spans.select(F.col("trace_id").alias("linked_trace_id"),
                          F.col("span_id").alias("linked_span_id"))
             .join(targets, ["linked_trace_id", "linked_span_id"], "left_semi")
             .distinct().withColumn("linked_found", F.lit(True)))
    return (links.join(found, ["linked_trace_id", "linked_span_id"], "left")
            .select("trace_id", "span_id", "linked_trace_id", "linked_span_id",
                    "trace_state",
                    F.coalesce("linked_found", F.lit(False)).alias("linked_found")))


def dedupe_spans(spans: DataFrame) -> DataFrame:
    """One row per distinct (trace_id, span_id); resent copies are identical."""
    return spans.dropDuplicates(["trace_id", "span_id"])


def trace_tree_depth(spans: DataFrame) -> DataFrame:
    """Depth of every span in its trace tree by pointer doubling.

    Each round joins the spans that have not reached a top yet with the span
    they point to and takes over its pointer, doubling the distance covered, so
    a chain of depth d needs about log2(d) rounds of one (trace_id, span_id)
    join each. As long as any chain leads to a top, every round brings some
    spans there; a round that brings none leaves only spans on cycles or below
    them, which get NULL depth. Each round checkpoints the spans that it moved to the
    shared folder; those that have reached a top are not written again.
    """
    checkpoint_root(spans.sparkSession)
    nodes = (spans.select("trace_id", "span_id", "parent_span_id")
             .dropDuplicates(["trace_id", "span_id"]))
    ids = nodes.select(F.col("trace_id").alias("_t"), F.col("span_id").alias("_p"))
    stored = F.col("_p").isNotNull()
    orphan = F.col("parent_span_id").isNotNull() & (F.col("parent_span_id") != "")
    moved = (nodes.join(ids, (F.col("trace_id") == F.col("_t"))
                        & (F.col("parent_span_id") == F.col("_p")), "left")
             .select("trace_id", "span_id", F.coalesce(F.col("_p"), F.col("span_id")).alias("up"),
                     stored.cast("int").alias("dist"), (~stored).alias("done"),
                     (~stored & orphan).alias("orphan"))
             .checkpoint())
    finished, climbing = moved.where("done"), moved.where("not done")
    pending = climbing.count()
    while pending:
        hop = finished.unionByName(climbing).select(
            F.col("trace_id").alias("_t"), F.col("span_id").alias("_s"),
            *[F.col(c).alias(f"_{c}") for c in ("up", "dist", "done", "orphan")])
        moved = (climbing.join(hop, (F.col("trace_id") == F.col("_t")) & (F.col("up") == F.col("_s")))
                 .select("trace_id", "span_id", F.col("_up").alias("up"),
                         (F.col("dist") + F.col("_dist")).alias("dist"),
                         F.col("_done").alias("done"), F.col("_orphan").alias("orphan"))
                 .checkpoint())
        finished, climbing = finished.unionByName(moved.where("done")), moved.where("not done")
        before, pending = pending, climbing.count()
        if pending == before:
            break
    return finished.unionByName(climbing).select(
        "trace_id", "span_id", F.when(F.col("done"), F.col("dist")).alias("depth"),
        F.when(F.col("done"), F.col("up")).alias("top_id"), "orphan")


def _hex15_value():
    tail = F.substring(F.col("trace_id"), -15, 15)
    valid = (F.length("trace_id") >= 15) & tail.rlike("^[0-9a-fA-F]{15}$")
    return valid, F.conv(tail, 16, 10).cast("decimal(20,0)")


def sample_traces(spans: DataFrame, ratio: float = 0.1) -> DataFrame:
    """Keep whole traces whose id's last 15 hex digits fall below
    ``ratio * 2^60``; a pure function of the id, so no shuffle and no state."""
    if not 0 <= ratio <= 1:
        raise ValueError("ratio must lie in [0, 1]")
    valid, value = _hex15_value()
    threshold = F.lit(ratio * float(2 ** 60)).cast("decimal(38,6)")
    return spans.where(valid & (value < threshold))


def sample_rows(spans: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli row sample: each stored row is kept on its own with
    probability ``fraction``. Sampling happens inside each scan task, so it
    costs no shuffle; the same seed on the same table gives the same rows."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    return spans.sample(withReplacement=False, fraction=float(fraction), seed=int(seed))


def approx_span_counts(spans: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Span counts per service estimated from a row sample, scaled by 1/f."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    return (sample_rows(spans, fraction, seed).groupBy("service_name")
            .agg((F.count(F.lit(1)) / F.lit(float(fraction))).alias("est_span_count")))


def span_self_time(spans: DataFrame) -> DataFrame:
    """Per service and operation: span count, total duration and self time,
    the part of each span's duration that no direct child covers.

    Children are clipped to their parent, and time in which several run at once
    counts once. Spans are de-duplicated first. Children meet their parent on
    (trace_id, span_id), so no trace is gathered in one place; within a parent
    they are read in order of their start, keeping only the latest end so far.
    """
    distinct = dedupe_spans(spans).select("trace_id", "span_id", "parent_span_id", "service_name",
                                          "span_name", "start_time_ns", "end_time_ns", "duration_ns")
    parents = distinct.select("trace_id", "span_id", F.col("start_time_ns").alias("_from"),
                              F.col("end_time_ns").alias("_to"))
    children = (distinct.where(~is_root())
                .select("trace_id", F.col("parent_span_id").alias("span_id"), "start_time_ns", "end_time_ns")
                .join(parents, ["trace_id", "span_id"])
                .select("trace_id", "span_id", F.greatest("start_time_ns", "_from").alias("_start"),
                        F.least("end_time_ns", "_to").alias("_end"))
                .where(F.col("_end") > F.col("_start")))
    earlier = (Window.partitionBy("trace_id", "span_id").orderBy("_start", "_end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh_from = F.greatest("_start", F.coalesce(F.max("_end").over(earlier), F.col("_start")))
    covered = (children.withColumn("_new", F.greatest(F.lit(0), F.col("_end") - fresh_from))
               .groupBy("trace_id", "span_id").agg(F.sum("_new").alias("_children")))
    joined = distinct.join(covered, ["trace_id", "span_id"], "left")
    self_ns = F.greatest(F.lit(0), F.col("duration_ns") - F.coalesce("_children", F.lit(0))).cast("decimal(38,0)")
    out = joined.groupBy("service_name", "span_name").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.sum(F.col("duration_ns").cast("decimal(38,0)")).alias("_total"),
        F.sum(self_ns).alias("_self"))
    return out.select("service_name", "span_name", "span_count",
                      F.col("_total").cast("long").alias("total_duration_ns"),
                      F.col("_self").cast("long").alias("self_duration_ns"),
                      F.when(F.col("_total") > 0, (F.col("_self") / F.col("_total"))
                             .cast("double")).alias("self_share"))


def critical_path_spans(spans: DataFrame) -> DataFrame:
    """The spans on each trace's critical path with their position (0 for
    the root): from the earliest root, each step goes to the direct child
    that ends last (ties by span id) until a span without children.

    Each span points to its parent only when it is that parent's last-ending
    child; walking those links upwards with :func:`trace_tree_depth` gives
    every span's position on its chain, and the spans whose chain tops out at
    the trace's root form its critical path. No trace is walked in one task.
    """
    distinct = dedupe_spans(spans).select("trace_id", "span_id", "parent_span_id",
                                          "service_name", "span_name", "start_time_ns",
                                          "end_time_ns", "duration_ns")
    critical_child = (distinct.where(~is_root())
                      .groupBy(F.col("trace_id").alias("_trace"),
                               F.col("parent_span_id").alias("_parent"))
                      .agg(F.min_by("span_id", F.struct((-F.col("end_time_ns")).alias("e"),
                                                        F.col("span_id").alias("s")))
                           .alias("_child")))
    links = (distinct.join(critical_child,
                           (F.col("trace_id") == F.col("_trace"))
                           & (F.col("span_id") == F.col("_child")), "left")
             .select("trace_id", "span_id",
                     F.coalesce(F.col("_parent"), F.lit("")).alias("parent_span_id")))
    positions = trace_tree_depth(links).select("trace_id", "span_id", "depth", "top_id")
    roots = (distinct.where(is_root()).groupBy("trace_id")
             .agg(F.min(F.struct("start_time_ns", "span_id", "duration_ns")).alias("_root"))
             .select(F.col("trace_id").alias("_rt"), F.col("_root.span_id").alias("_rs"),
                     "_root"))
    # joined on (trace, chain top): spans off the critical path are mostly
    # their own tops, so even a very large trace spreads over many keys
    return (positions.join(roots, (F.col("trace_id") == F.col("_rt"))
                           & (F.col("top_id") == F.col("_rs")))
            .join(distinct.select("trace_id", "span_id", "service_name", "span_name", "duration_ns",
                                  "start_time_ns", "end_time_ns"), ["trace_id", "span_id"])
            .select("trace_id", "span_id", F.col("depth").alias("position"), "service_name",
                    "span_name", "duration_ns", "start_time_ns", "end_time_ns",
                    F.col("_root.span_id").alias("root_span_id"),
                    F.col("_root.duration_ns").alias("root_duration_ns")))


def critical_path(spans: DataFrame) -> DataFrame:
    """Per trace with a root: the chain of spans that determines when it
    ends (see :func:`critical_path_spans`), its length, the services along
    it in order and the operation at its end."""
    on_path = critical_path_spans(spans)
    ordered = F.array_sort(F.collect_list(F.struct("position", "service_name", "span_name")))
    return on_path.groupBy("trace_id").agg(
        F.first("root_span_id").alias("root_span_id"),
        F.first("root_duration_ns").alias("duration_ns"),
        F.count(F.lit(1)).alias("path_length"),
        ordered.alias("_path")).select(
        "trace_id", "root_span_id", "duration_ns", "path_length",
        F.transform("_path", lambda p: p["service_name"]).alias("path_services"),
        F.element_at("_path", -1)["span_name"].alias("leaf_span_name"))


def slow_trace_breakdown(spans: DataFrame, start, end, k: int = 20) -> DataFrame:
    """For the k slowest traces started in [start, end] (as
    :func:`slowest_traces` ranks them), the time each service spends on the
    critical path: each path span's duration minus the time it shares with the
    next span on the path, summed per service, with its share of the root's
    duration. The slowest traces are a bounded key list; the path of each is
    ordered inside its own small window."""
    slow = slowest_traces(spans, start, end, k).select("trace_id")
    on_path = critical_path_spans(spans.join(slow, "trace_id", "left_semi"))
    path = Window.partitionBy("trace_id").orderBy("position")
    shared = (F.least(F.col("end_time_ns"), F.lead("end_time_ns").over(path))
              - F.greatest(F.col("start_time_ns"), F.lead("start_time_ns").over(path)))
    last = F.lead("position").over(path).isNull()
    own = F.col("duration_ns") - F.when(last, 0).otherwise(F.greatest(F.lit(0), shared))
    per_span = on_path.withColumn("_own", own)
    return (per_span.groupBy("trace_id", "service_name").agg(
        F.sum("_own").cast("long").alias("critical_self_ns"),
        F.first("root_duration_ns").alias("_root_ns"))
        .select("trace_id", "service_name", "critical_self_ns",
                F.when(F.col("_root_ns") > 0, F.col("critical_self_ns") / F.col("_root_ns"))
                .alias("share")))


def span_attribute_cardinality(spans: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per service and span attribute key: rows carrying the key and the
    approximate number of distinct values (HyperLogLog with relative standard
    deviation ``rsd``), to find attributes whose values explode storage.
    The sketch state per group is a few kilobytes whatever the cardinality."""
    entries = spans.select("service_name", F.explode(F.coalesce(
        F.col("attributes"), F.create_map().cast("map<string,string>"))).alias("key", "value"))
    return entries.groupBy("service_name", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct_values"))


def request_flows(spans: DataFrame) -> DataFrame:
    """Traces grouped by their root and the set of calls that they make.

    A call is a span and its parent in the same trace, named by service and operation.
    Calls are first reduced to the distinct ones of each trace, so a huge trace
    gathers no more than there are operations to call.
    """
    named = spans.select("trace_id", "span_id", "parent_span_id", "service_name", "span_name").dropDuplicates(["trace_id", "span_id"])
    parents = named.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service_name").alias("parent_service"),
                           F.col("span_name").alias("parent_name"))
    call = F.struct("parent_service", "parent_name", F.col("service_name").alias("child_service"), F.col("span_name").alias("child_name"))
    calls = (named.join(parents, ["trace_id", "parent_span_id"]).select("trace_id", call.alias("call")).distinct()
             .groupBy("trace_id").agg(F.sort_array(F.collect_list("call")).alias("calls")))
    none = F.array().cast(calls.schema["calls"].dataType)
    flows = trace_index(spans).join(calls, "trace_id", "left").withColumn("calls", F.coalesce("calls", none))
    keys = ["root_service_name", "root_span_name", "calls"]
    found = aggregate_with_percentiles(
        flows.select(*keys, "trace_id", "duration_ns", "has_errors", "min_timestamp"), keys, "duration_ns", {"median_duration_ns": 0.5},
        [F.count(F.lit(1)).alias("trace_count"), F.count_if("has_errors").alias("error_count"), F.min("min_timestamp").alias("first_seen"),
         F.max("min_timestamp").alias("last_seen"), F.min("trace_id").alias("example_trace_id")])
    return found.select(*keys, "trace_count", "error_count", "median_duration_ns", "first_seen", "last_seen", "example_trace_id")
