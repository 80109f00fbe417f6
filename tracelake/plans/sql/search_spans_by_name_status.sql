-- Failed spans of the most common operation name, newest first.
SELECT trace_id, span_id, parent_span_id, span_name, span_kind, start_time, end_time,
       duration_ns, status_code, status_message, service_name, attributes
FROM spans
WHERE span_name = (SELECT span_name FROM spans GROUP BY span_name
                   ORDER BY count(*) DESC, span_name LIMIT 1)
  AND status_code = 'error'
ORDER BY timestamp DESC, trace_id, span_id
LIMIT 100
