-- Hourly error-log counts with the ten earliest bodies, sorted.
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS timestamp,
       service_name, severity_text,
       count(*) AS error_count,
       list_sort(list(body ORDER BY timestamp_ns, body)[1:10]) AS sample_messages
FROM log_records
WHERE severity_number >= 17
GROUP BY 1, 2, 3
