-- Cross-service edges over the last week of child spans.
WITH parents AS (SELECT DISTINCT trace_id, span_id, service_name AS parent_service FROM spans),
edges AS (
  SELECT c.timestamp, p.parent_service, c.service_name AS child_service, c.duration_ns,
         c.status_code
  FROM spans c JOIN parents p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
  WHERE p.parent_service <> c.service_name
    AND c.timestamp >= (SELECT max(timestamp) FROM spans) - INTERVAL 7 DAY
    AND c.timestamp <= (SELECT max(timestamp) FROM spans))
SELECT parent_service, child_service,
       count(*) AS call_count,
       count(*) FILTER (WHERE status_code = 'error') AS error_count,
       count(*) FILTER (WHERE status_code = 'error') / count(*) * 100.0 AS error_pct,
       avg(duration_ns) AS avg_duration_ns,
       quantile_cont(duration_ns, 0.95) AS p95_duration_ns
FROM edges
GROUP BY 1, 2
