-- Cumulative duration buckets in seconds per service.
WITH s AS (
  SELECT service_name, duration_ns,
         unnest([0.001::DOUBLE, 0.01, 0.1, 0.5, 1.0, 5.0, 10.0, 'inf'::DOUBLE]) AS le
  FROM spans)
SELECT service_name, le,
       count(*) FILTER (WHERE duration_ns / 1e9 <= le) AS bucket_count,
       sum(duration_ns) / 1e9 AS sum_seconds,
       count(*) AS count
FROM s
GROUP BY service_name, le
