-- Merged per-day index rows equal the index over all spans.
SELECT trace_id,
       min(start_time) AS min_timestamp,
       max(end_time) AS max_timestamp,
       list_sort(list_distinct(list(service_name))) AS service_names,
       coalesce(arg_min(service_name, (start_time_ns, span_id))
                FILTER (WHERE parent_span_id IS NULL OR parent_span_id = ''), '')
           AS root_service_name,
       coalesce(arg_min(span_name, (start_time_ns, span_id))
                FILTER (WHERE parent_span_id IS NULL OR parent_span_id = ''), '')
           AS root_span_name,
       max(duration_ns) AS duration_ns,
       count(*) AS span_count,
       bool_or(status_code = 'error') AS has_errors
FROM spans
GROUP BY trace_id
