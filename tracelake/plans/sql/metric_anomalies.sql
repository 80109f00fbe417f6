-- Hours of gauges against the median level of their series.
WITH hours AS (
  SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS timestamp,
         metric_name, service_name, list_sort(map_entries(attributes)) AS series, avg(value) AS value
  FROM metric_points WHERE metric_type = 'gauge' GROUP BY 1, 2, 3, 4),
levels AS (
  SELECT *, median(value) OVER (PARTITION BY metric_name, service_name, series) AS usual FROM hours),
spreads AS (
  SELECT *, greatest(median(abs(value - usual)) OVER (PARTITION BY metric_name, service_name, series),
                     abs(usual) * 0.01) AS spread FROM levels)
SELECT timestamp, metric_name, service_name, map_from_entries(series) AS attributes, value, usual, spread,
       abs(value - usual) > 3 * spread AS anomaly
FROM spreads
