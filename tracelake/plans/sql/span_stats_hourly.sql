-- Hourly statistics per service, operation and kind.
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS timestamp,
       service_name, span_name, span_kind,
       count(*) AS call_count,
       count(*) FILTER (WHERE status_code = 'error') AS error_count,
       avg(duration_ns) AS avg_duration_ns,
       min(duration_ns) AS min_duration_ns,
       max(duration_ns) AS max_duration_ns,
       quantile_cont(duration_ns, 0.5) AS p50_duration_ns,
       quantile_cont(duration_ns, 0.95) AS p95_duration_ns,
       quantile_cont(duration_ns, 0.99) AS p99_duration_ns
FROM spans
GROUP BY 1, 2, 3, 4
