-- References to spans per kind, hour and service, and those whose span is not stored.
WITH stored AS (SELECT DISTINCT trace_id, span_id FROM spans),
once AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans),
refs AS (
  SELECT 'parent' AS kind, timestamp, service_name, trace_id AS t, parent_span_id AS s FROM once
  UNION ALL
  SELECT 'link', timestamp, service_name, l.trace_id, l.span_id
  FROM (SELECT timestamp, service_name, unnest(links) AS l FROM once)
  UNION ALL
  SELECT 'log', timestamp, service_name, trace_id, span_id FROM log_records)
SELECT kind, to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1e6) AS hour,
       service_name, count(*) AS reference_count,
       count(*) FILTER (WHERE stored.span_id IS NULL) AS lost_count,
       count(DISTINCT (t, s)) FILTER (WHERE stored.span_id IS NULL) AS lost_spans
FROM refs LEFT JOIN stored ON t = stored.trace_id AND s = stored.span_id
WHERE t <> '' AND s <> ''
GROUP BY 1, 2, 3
