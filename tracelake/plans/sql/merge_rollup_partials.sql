-- Merged batch partials equal the five-minute rollup of the whole table.
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 300000000) / 1e6) AS timestamp,
       metric_name, service_name, metric_type,
       map_from_entries(list_sort(map_entries(attributes))) AS attributes,
       avg(value) AS value_avg, min(value) AS value_min, max(value) AS value_max,
       sum(value) AS value_sum, count(value) AS value_count
FROM metric_points
GROUP BY 1, 2, 3, 4, list_sort(map_entries(attributes))
