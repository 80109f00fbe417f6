-- The 20 traces started in the last week with the longest span.
WITH idx AS (
  SELECT trace_id, min(start_time) AS min_timestamp, max(duration_ns) AS duration_ns,
         coalesce(arg_min(service_name, (start_time_ns, span_id))
                  FILTER (WHERE parent_span_id IS NULL OR parent_span_id = ''), '')
             AS root_service_name,
         coalesce(arg_min(span_name, (start_time_ns, span_id))
                  FILTER (WHERE parent_span_id IS NULL OR parent_span_id = ''), '')
             AS root_span_name,
         count(*) AS span_count, bool_or(status_code = 'error') AS has_errors
  FROM spans GROUP BY trace_id)
SELECT trace_id, duration_ns, root_service_name, root_span_name, span_count, has_errors
FROM idx
WHERE min_timestamp >= (SELECT max(timestamp) FROM spans) - INTERVAL 7 DAY
  AND min_timestamp <= (SELECT max(timestamp) FROM spans)
ORDER BY duration_ns DESC, trace_id
LIMIT 20
