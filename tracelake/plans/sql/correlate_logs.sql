-- Logs of every trace that has a failed span.
SELECT timestamp, severity_text, body, service_name, trace_id, span_id, attributes
FROM log_records
WHERE trace_id IN (SELECT trace_id FROM spans WHERE status_code = 'error'
                   AND trace_id IS NOT NULL AND trace_id <> '')
