-- ERROR logs of the last week, newest first.
SELECT timestamp, severity_text, body, service_name, trace_id, span_id, attributes
FROM log_records
WHERE timestamp >= (SELECT max(timestamp) FROM log_records) - INTERVAL 7 DAY
  AND timestamp <= (SELECT max(timestamp) FROM log_records)
  AND severity_text = 'ERROR'
ORDER BY timestamp DESC, timestamp_ns DESC, trace_id, span_id, body
LIMIT 100
