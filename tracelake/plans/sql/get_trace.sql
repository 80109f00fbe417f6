-- The spans of the trace with most stored rows, newest first.
SELECT trace_id, span_id, parent_span_id, span_name, span_kind, start_time, end_time,
       duration_ns, status_code, status_message, service_name, attributes
FROM spans
WHERE trace_id = (SELECT trace_id FROM spans GROUP BY trace_id
                  ORDER BY count(*) DESC, trace_id LIMIT 1)
ORDER BY timestamp DESC, trace_id, span_id
LIMIT 100
