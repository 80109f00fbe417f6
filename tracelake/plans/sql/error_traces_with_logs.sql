-- Traces with failed spans in the last week, with their tied log counts.
WITH errs AS (
  SELECT trace_id, count(*) AS error_span_count FROM spans
  WHERE status_code = 'error'
    AND timestamp >= (SELECT max(timestamp) FROM spans) - INTERVAL 7 DAY
    AND timestamp <= (SELECT max(timestamp) FROM spans)
  GROUP BY trace_id),
roots AS (
  SELECT trace_id, arg_min(service_name, (start_time_ns, span_id)) AS root_service_name
  FROM spans WHERE parent_span_id IS NULL OR parent_span_id = '' GROUP BY trace_id),
lg AS (
  SELECT trace_id, count(*) AS log_count,
         count(*) FILTER (WHERE severity_number >= 17) AS error_log_count
  FROM log_records GROUP BY trace_id)
SELECT e.trace_id, coalesce(r.root_service_name, '') AS root_service_name,
       e.error_span_count, coalesce(l.log_count, 0) AS log_count,
       coalesce(l.error_log_count, 0) AS error_log_count
FROM errs e LEFT JOIN roots r USING (trace_id) LEFT JOIN lg l USING (trace_id)
