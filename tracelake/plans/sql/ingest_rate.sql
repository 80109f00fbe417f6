-- Spans per UTC minute and per second over the last hour.
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 60000000) / 1e6) AS time,
       count(*) AS span_count,
       count(*) / 60.0 AS rate
FROM spans
WHERE timestamp > (SELECT max(timestamp) FROM spans) - INTERVAL 1 HOUR
GROUP BY 1
ORDER BY 1
