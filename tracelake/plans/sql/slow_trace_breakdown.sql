-- Per service: time on the critical path of the 20 slowest traces of the week.
WITH RECURSIVE d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trace_id, span_id, parent_span_id, service_name, start_time_ns, end_time_ns,
           duration_ns, row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans)
  WHERE rn = 1),
idx AS (
  SELECT trace_id, min(start_time) AS min_timestamp, max(duration_ns) AS duration_ns
  FROM spans GROUP BY trace_id),
slow AS (
  SELECT trace_id FROM idx
  WHERE min_timestamp >= (SELECT max(timestamp) FROM spans) - INTERVAL 7 DAY
    AND min_timestamp <= (SELECT max(timestamp) FROM spans)
  ORDER BY duration_ns DESC, trace_id LIMIT 20),
c AS (SELECT trace_id, parent_span_id, arg_min(span_id, (-end_time_ns, span_id)) AS child
      FROM d WHERE parent_span_id IS NOT NULL AND parent_span_id <> '' GROUP BY 1, 2),
r AS (SELECT trace_id, arg_min(span_id, (start_time_ns, span_id)) AS root,
             arg_min(duration_ns, (start_time_ns, span_id)) AS root_ns
      FROM d WHERE (parent_span_id IS NULL OR parent_span_id = '')
        AND trace_id IN (SELECT trace_id FROM slow) GROUP BY 1),
walk(trace_id, span_id, pos) AS (
  SELECT trace_id, root, 0 FROM r
  UNION ALL
  SELECT w.trace_id, c.child, w.pos + 1
  FROM walk w JOIN c ON c.trace_id = w.trace_id AND c.parent_span_id = w.span_id),
p AS (
  SELECT w.trace_id, d.service_name, r.root_ns,
         d.duration_ns - coalesce(greatest(0,
             CASE WHEN lead(w.pos) OVER path IS NOT NULL
                  THEN least(d.end_time_ns, lead(d.end_time_ns) OVER path)
                       - greatest(d.start_time_ns, lead(d.start_time_ns) OVER path) END), 0) AS own
  FROM walk w JOIN d USING (trace_id, span_id) JOIN r USING (trace_id)
  WINDOW path AS (PARTITION BY w.trace_id ORDER BY w.pos))
SELECT trace_id, service_name, sum(own)::BIGINT AS critical_self_ns,
       CASE WHEN any_value(root_ns) > 0 THEN sum(own) / any_value(root_ns) END AS share
FROM p GROUP BY trace_id, service_name
