-- Latency and errors per operation before and after the release of 8 March 2025.
WITH once AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans),
before AS (
  SELECT service_name, span_name, span_kind, count(*) AS calls, quantile_cont(duration_ns, 0.95) AS p95,
         count(*) FILTER (WHERE status_code = 'error') * 100.0 / count(*) AS errors
  FROM once WHERE epoch_us(timestamp) < epoch_us(TIMESTAMP '2025-03-08') GROUP BY 1, 2, 3),
later AS (
  SELECT service_name, span_name, span_kind, count(*) AS calls, quantile_cont(duration_ns, 0.95) AS p95,
         count(*) FILTER (WHERE status_code = 'error') * 100.0 / count(*) AS errors
  FROM once WHERE epoch_us(timestamp) >= epoch_us(TIMESTAMP '2025-03-08') GROUP BY 1, 2, 3)
SELECT service_name, span_name, span_kind, b.calls AS calls_before, a.calls AS calls_after,
       b.p95 AS p95_before_ns, a.p95 AS p95_after_ns,
       CASE WHEN b.p95 <> 0 THEN a.p95 / b.p95 END AS slowdown,
       b.errors AS error_pct_before, a.errors AS error_pct_after
FROM before b JOIN later a USING (service_name, span_name, span_kind)
