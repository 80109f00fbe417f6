-- Runs of at least two consecutive minutes with more than 5% error spans.
WITH m AS (
  SELECT service_name, floor(epoch_us(timestamp) / 60000000)::BIGINT AS minute,
         count(*) AS spans, count(*) FILTER (WHERE status_code = 'error') AS errors
  FROM spans GROUP BY 1, 2),
f AS (
  SELECT *, minute - row_number() OVER (PARTITION BY service_name ORDER BY minute) AS run
  FROM m WHERE errors * 100.0 > spans * 5.0),
b AS (
  SELECT service_name, min(minute) AS first, max(minute) AS last, count(*) AS minutes,
         sum(spans) AS spans, sum(errors) AS errors
  FROM f GROUP BY service_name, run)
SELECT service_name, to_timestamp(first * 60) AS start, to_timestamp((last + 1) * 60) AS "end",
       minutes, spans::BIGINT AS spans, errors::BIGINT AS errors,
       errors / spans * 100.0 AS error_pct
FROM b WHERE minutes >= 2
