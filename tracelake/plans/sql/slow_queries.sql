-- The ten most recent operations slower than one second.
SELECT query_start_time, query_id, query, query_duration_ms
FROM query_log WHERE query_duration_ms > 1000
ORDER BY query_start_time DESC, query_id, event_time
LIMIT 10
