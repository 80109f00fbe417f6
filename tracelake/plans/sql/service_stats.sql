-- Per-service span statistics over the hour before the newest stored span.
SELECT service_name,
       count(*) AS span_count,
       avg(duration_ns) AS avg_duration_ns,
       quantile_cont(duration_ns, 0.95) AS p95_duration_ns,
       count(*) FILTER (WHERE status_code = 'error') AS error_count
FROM spans
WHERE timestamp >= (SELECT max(timestamp) FROM spans) - INTERVAL 1 HOUR
GROUP BY service_name
ORDER BY span_count DESC, service_name
