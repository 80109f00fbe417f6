-- Services ranked by span count, strictly after newest span minus an hour.
SELECT service_name, count(*) AS span_count
FROM spans
WHERE timestamp > (SELECT max(timestamp) FROM spans) - INTERVAL 1 HOUR
GROUP BY service_name
ORDER BY span_count DESC, service_name
LIMIT 10
