WITH s AS (
    SELECT trace_id, span_id, any_value(parent_span_id) AS parent_span_id,
           any_value(service_name) AS service_name, any_value(span_name) AS span_name
    FROM spans GROUP BY trace_id, span_id
), calls AS (
    SELECT trace_id, list_sort(list(call)) AS calls
    FROM (SELECT DISTINCT c.trace_id,
                 {'parent_service': p.service_name, 'parent_name': p.span_name,
                  'child_service': c.service_name, 'child_name': c.span_name} AS call
          FROM s c JOIN s p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id)
    GROUP BY trace_id
), roots AS (
    SELECT trace_id, service_name, span_name
    FROM spans WHERE parent_span_id IS NULL OR parent_span_id = ''
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_time_ns, span_id) = 1
), traces AS (
    SELECT trace_id, min(timestamp) AS min_timestamp, max(duration_ns) AS duration_ns,
           bool_or(status_code = 'error') AS has_errors
    FROM spans GROUP BY trace_id
)
SELECT coalesce(r.service_name, '') AS root_service_name, coalesce(r.span_name, '') AS root_span_name,
       coalesce(c.calls, []) AS calls, count(*) AS trace_count,
       count(*) FILTER (WHERE has_errors) AS error_count,
       quantile_cont(duration_ns::DOUBLE, 0.5) AS median_duration_ns,
       min(min_timestamp) AS first_seen, max(min_timestamp) AS last_seen,
       min(t.trace_id) AS example_trace_id
FROM traces t LEFT JOIN roots r USING (trace_id) LEFT JOIN calls c USING (trace_id)
GROUP BY ALL
