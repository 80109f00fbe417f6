"""Plain-Python versions of the flattening rules, to test the Spark code against."""

from __future__ import annotations

import base64
import datetime as dt

import pyarrow.parquet as pq

KINDS = {0: "internal", 1: "internal", 2: "server", 3: "client", 4: "producer", 5: "consumer"}
CODES = {0: "unset", 1: "ok", 2: "error"}
EPOCH = dt.datetime(1970, 1, 1)


def rows_of(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def ts(ns):
    return None if ns is None else EPOCH + dt.timedelta(microseconds=ns // 1000)


def hexid(b) -> str:
    if isinstance(b, str):
        return b.lower()
    return b.hex() if b else ""


def value_text(v):
    if v is None:
        return None
    if v.get("stringValue") is not None:
        return v["stringValue"]
    if v.get("intValue") is not None:
        return str(int(v["intValue"]))
    if v.get("doubleValue") is not None:
        return repr(float(v["doubleValue"]))
    if v.get("boolValue") is not None:
        return "true" if v["boolValue"] else "false"
    if v.get("bytesValue") is not None:
        return base64.b64encode(v["bytesValue"]).decode()
    if v.get("arrayValue") is not None:
        return v["arrayValue"]
    if v.get("kvlistValue") is not None:
        return v["kvlistValue"]
    return None


def attrs(kvs) -> dict:
    out = {}
    for kv in kvs or []:
        if kv.get("key") is None:
            continue
        out.pop(kv["key"], None)
        text = value_text(kv.get("value"))
        out[kv["key"]] = "" if text is None else text
    return out


def resource_cols(res: dict) -> dict:
    return {"service_name": res.get("service.name", ""),
            "service_namespace": res.get("service.namespace", ""),
            "service_instance_id": res.get("service.instance.id", ""),
            "deployment_environment": res.get("deployment.environment", "")}


def records(requests, resource_field, scope_field, record_field):
    for req in requests:
        for rs in req[resource_field] or []:
            res = attrs((rs.get("resource") or {}).get("attributes"))
            for ss in rs.get(scope_field) or []:
                scope = ss.get("scope") or {}
                for rec in ss.get(record_field) or []:
                    yield req, res, scope, rec


def span_reason(sp) -> str | None:
    kind = sp.get("kind") or 0
    status = sp.get("status")
    start, end = sp.get("startTimeUnixNano"), sp.get("endTimeUnixNano")
    if kind < 0 or kind > 5:
        return "bad_kind"
    if status is not None and not 0 <= (status.get("code") or 0) <= 2:
        return "bad_status"
    if start is None or start <= 0 or end is None or end <= 0:
        return "bad_time"
    if end < start:
        return "end_before_start"
    return None


def flatten_spans(requests) -> tuple[list[dict], list[dict]]:
    stored, rejected = [], []
    for req, res, scope, sp in records(requests, "resourceSpans", "scopeSpans", "spans"):
        reason = span_reason(sp)
        if reason:
            rejected.append({"request_id": req["request_id"], "trace_id": hexid(sp["traceId"]),
                             "span_id": hexid(sp["spanId"]), "reason": reason})
            continue
        status = sp.get("status") or {}
        start, end = sp["startTimeUnixNano"], sp["endTimeUnixNano"]
        stored.append({
            "timestamp": ts(start), "trace_id": hexid(sp["traceId"]),
            "span_id": hexid(sp["spanId"]), "parent_span_id": hexid(sp["parentSpanId"]),
            "span_name": sp["name"], "span_kind": KINDS[sp.get("kind") or 0],
            "start_time": ts(start), "end_time": ts(end), "start_time_ns": start,
            "end_time_ns": end, "duration_ns": end - start,
            "status_code": CODES[status.get("code") or 0],
            "status_message": status.get("message") or "",
            **resource_cols(res),
            "attributes": attrs(sp.get("attributes")), "resource_attributes": res,
            "events": [{"timestamp": ts(e["timeUnixNano"]), "name": e["name"],
                        "attributes": attrs(e.get("attributes"))} for e in sp.get("events") or []],
            "links": [{"trace_id": hexid(k["traceId"]), "span_id": hexid(k["spanId"]),
                       "trace_state": k.get("traceState") or "",
                       "attributes": attrs(k.get("attributes"))} for k in sp.get("links") or []],
            "instrumentation_scope_name": scope.get("name") or "",
            "instrumentation_scope_version": scope.get("version") or ""})
    return stored, rejected


def flatten_logs(requests) -> tuple[list[dict], list[dict]]:
    stored, rejected = [], []
    for req, res, scope, rec in records(requests, "resourceLogs", "scopeLogs", "logRecords"):
        t = rec.get("timeUnixNano")
        sev = rec.get("severityNumber")
        reason = ("bad_time" if t is None or t <= 0
                  else "bad_severity" if sev is not None and not 0 <= sev <= 24 else None)
        if reason:
            rejected.append({"request_id": req["request_id"], "trace_id": hexid(rec["traceId"]),
                             "span_id": hexid(rec["spanId"]), "reason": reason})
            continue
        body = rec.get("body") or {}
        text = body.get("stringValue")
        if text is None:
            text = value_text(body) or ""
        kind = ("json" if body.get("kvlistValue") is not None or body.get("arrayValue") is not None
                else "bytes" if body.get("bytesValue") is not None and body.get("stringValue") is None
                else "string")
        stored.append({
            "timestamp": ts(t), "observed_timestamp": ts(rec.get("observedTimeUnixNano")),
            "timestamp_ns": t, "observed_timestamp_ns": rec.get("observedTimeUnixNano"),
            "severity_number": sev or 0, "severity_text": rec.get("severityText") or "",
            "body": text, "body_type": kind, **resource_cols(res),
            "host_name": res.get("host.name", ""),
            "trace_id": hexid(rec["traceId"]), "span_id": hexid(rec["spanId"]),
            "trace_flags": (rec.get("flags") or 0) % 256,
            "attributes": attrs(rec.get("attributes")), "resource_attributes": res,
            "instrumentation_scope_name": scope.get("name") or "",
            "instrumentation_scope_version": scope.get("version") or ""})
    return stored, rejected


def flatten_metric_points(requests) -> tuple[list[dict], list[dict]]:
    stored, rejected = [], []
    for req, res, scope, m in records(requests, "resourceMetrics", "scopeMetrics", "metrics"):
        points = []
        for kind in ("gauge", "sum", "histogram", "summary"):
            body = m.get(kind)
            if body is None:
                continue
            for p in body.get("dataPoints") or []:
                if kind in ("gauge", "sum"):
                    mtype = ("counter" if kind == "sum" and body.get("isMonotonic") else "gauge")
                    value = p["asDouble"] if p.get("asDouble") is not None else (
                        None if p.get("asInt") is None else float(p["asInt"]))
                    points.append((mtype, p, value, [], []))
                elif kind == "histogram":
                    points.append(("histogram", p, p.get("sum"), p.get("bucketCounts") or [],
                                   p.get("explicitBounds") or []))
                else:
                    points.append(("summary", p, p.get("sum"), [], []))
        exp = m.get("exponentialHistogram")
        for p in (exp or {}).get("dataPoints") or []:
            rejected.append({"request_id": req["request_id"], "metric_name": m["name"],
                             "reason": "exponential_histogram"})
        if all(m.get(k) is None for k in ("gauge", "sum", "histogram", "summary",
                                          "exponentialHistogram")):
            rejected.append({"request_id": req["request_id"], "metric_name": m["name"],
                             "reason": "no_data"})
        for mtype, p, value, counts, bounds in points:
            t = p.get("timeUnixNano")
            if t is None or t <= 0:
                rejected.append({"request_id": req["request_id"], "metric_name": m["name"],
                                 "reason": "bad_time"})
                continue
            stored.append({
                "timestamp": ts(t), "timestamp_ns": t, "metric_name": m["name"],
                "metric_type": mtype, "value": value, "bucket_counts": counts,
                "explicit_bounds": bounds, **resource_cols(res),
                "attributes": attrs(p.get("attributes")), "resource_attributes": res,
                "instrumentation_scope_name": scope.get("name") or "",
                "instrumentation_scope_version": scope.get("version") or ""})
    return stored, rejected
