-- Hourly sum of the most common metric per value of its 'route' attribute.
WITH m AS (SELECT metric_name FROM metric_points GROUP BY metric_name
           ORDER BY count(*) DESC, metric_name LIMIT 1)
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS ts,
       attributes['route'] AS label, sum(value) AS value
FROM metric_points
WHERE metric_name = (SELECT metric_name FROM m)
  AND timestamp >= (SELECT max(timestamp) FROM metric_points) - INTERVAL 7 DAY
  AND timestamp <= (SELECT max(timestamp) FROM metric_points)
GROUP BY 1, 2 ORDER BY 1, 2
