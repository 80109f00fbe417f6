-- The ten most recent finished inserts.
SELECT query_start_time, query_id, query, query_duration_ms, written_rows
FROM query_log WHERE type = 'QueryFinish' AND starts_with(query, 'INSERT')
ORDER BY query_start_time DESC, query_id
LIMIT 10
