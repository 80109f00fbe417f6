-- Error share per UTC minute and service over the last hour.
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 60000000) / 1e6) AS time,
       service_name,
       count(*) FILTER (WHERE status_code = 'error') / count(*) * 100.0 AS error_rate
FROM spans
WHERE timestamp > (SELECT max(timestamp) FROM spans) - INTERVAL 1 HOUR
GROUP BY 1, 2
ORDER BY 1, 2
