-- Hourly tier: buckets whose start lies in the last week, weighted average.
WITH m AS (SELECT metric_name FROM metric_points GROUP BY metric_name
           ORDER BY count(*) DESC, metric_name LIMIT 1),
b AS (SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS ts,
             value FROM metric_points WHERE metric_name = (SELECT metric_name FROM m))
SELECT ts, avg(value) AS value FROM b
WHERE ts >= (SELECT max(timestamp) FROM metric_points) - INTERVAL 7 DAY
  AND ts <= (SELECT max(timestamp) FROM metric_points)
GROUP BY ts ORDER BY ts
