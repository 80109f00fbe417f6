-- Service pairs before and after 8 March 2025, from single calls instead of the hourly table.
WITH parents AS (SELECT DISTINCT trace_id, span_id, service_name AS parent_service FROM spans),
calls AS (
  SELECT p.parent_service, c.service_name AS child_service, c.status_code,
         (epoch_us(c.timestamp) - epoch_us(c.timestamp) % 3600000000) AS us,
         epoch_us(c.timestamp) >= epoch_us(TIMESTAMP '2025-03-08') AS late
  FROM spans c JOIN parents p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
  WHERE p.parent_service <> c.service_name)
SELECT parent_service, child_service,
       count(*) FILTER (WHERE NOT late) AS calls_before, count(*) FILTER (WHERE late) AS calls_after,
       count(*) FILTER (WHERE NOT late AND status_code = 'error') AS errors_before,
       count(*) FILTER (WHERE late AND status_code = 'error') AS errors_after,
       to_timestamp(min(us) / 1e6) AS first_hour, to_timestamp(max(us) / 1e6) AS last_hour,
       CASE WHEN bool_and(late) THEN 'new' WHEN bool_or(late) THEN 'kept' ELSE 'gone' END AS change
FROM calls GROUP BY 1, 2
