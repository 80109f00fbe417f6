-- Log records and body bytes per hour, service and normalised severity.
WITH s AS (
  SELECT *, CASE WHEN upper(trim(severity_text)) = 'WARNING' THEN 'WARN'
                 ELSE upper(trim(severity_text)) END AS folded
  FROM log_records)
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS timestamp,
       service_name,
       CASE WHEN coalesce(folded, '') <> '' THEN folded
            WHEN severity_number BETWEEN 1 AND 4 THEN 'TRACE'
            WHEN severity_number BETWEEN 5 AND 8 THEN 'DEBUG'
            WHEN severity_number BETWEEN 9 AND 12 THEN 'INFO'
            WHEN severity_number BETWEEN 13 AND 16 THEN 'WARN'
            WHEN severity_number BETWEEN 17 AND 20 THEN 'ERROR'
            WHEN severity_number BETWEEN 21 AND 24 THEN 'FATAL'
            ELSE 'UNSPECIFIED' END AS severity,
       count(*) AS log_count,
       sum(octet_length(encode(body))) AS body_bytes
FROM s
GROUP BY 1, 2, 3
