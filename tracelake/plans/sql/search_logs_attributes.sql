-- Logs of the last week holding the most common attribute key with its
-- most common value, newest first.
WITH k AS (SELECT key FROM (SELECT unnest(map_keys(attributes)) AS key FROM log_records)
           GROUP BY key ORDER BY count(*) DESC, key LIMIT 1),
     v AS (SELECT val FROM (SELECT attributes[(SELECT key FROM k)] AS val FROM log_records)
           WHERE val IS NOT NULL GROUP BY val ORDER BY count(*) DESC, val LIMIT 1)
SELECT timestamp, severity_text, body, service_name, trace_id, span_id, attributes
FROM log_records
WHERE timestamp >= (SELECT max(timestamp) FROM log_records) - INTERVAL 7 DAY
  AND timestamp <= (SELECT max(timestamp) FROM log_records)
  AND attributes[(SELECT key FROM k)] = (SELECT val FROM v)
ORDER BY timestamp DESC, timestamp_ns DESC, trace_id, span_id, body
LIMIT 100
