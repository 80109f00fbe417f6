-- Latest value per series and minute of the most common gauge.
WITH m AS (SELECT metric_name FROM metric_points WHERE metric_type = 'gauge'
           GROUP BY metric_name ORDER BY count(*) DESC, metric_name LIMIT 1)
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 60000000) / 1e6) AS ts,
       service_name,
       map_from_entries(list_sort(map_entries(attributes))) AS attributes,
       arg_max(value, (timestamp_ns, value)) AS value,
       CAST(NULL AS DOUBLE) AS share
FROM metric_points
WHERE metric_name = (SELECT metric_name FROM m)
GROUP BY 1, metric_name, service_name, metric_type, list_sort(map_entries(attributes))
