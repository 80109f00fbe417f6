-- Hourly cross-service parent -> child edges with child latency.
WITH parents AS (SELECT DISTINCT trace_id, span_id, service_name AS parent_service FROM spans),
edges AS (
  SELECT c.timestamp, p.parent_service, c.service_name AS child_service, c.duration_ns,
         c.status_code
  FROM spans c JOIN parents p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
  WHERE p.parent_service <> c.service_name)
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS timestamp,
       parent_service, child_service,
       count(*) AS call_count,
       count(*) FILTER (WHERE status_code = 'error') AS error_count,
       avg(duration_ns) AS avg_duration_ns,
       quantile_cont(duration_ns, 0.95) AS p95_duration_ns,
       quantile_cont(duration_ns, 0.99) AS p99_duration_ns
FROM edges
GROUP BY 1, 2, 3
