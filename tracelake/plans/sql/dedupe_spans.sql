-- One row per distinct (trace_id, span_id).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans)
WHERE rn = 1
