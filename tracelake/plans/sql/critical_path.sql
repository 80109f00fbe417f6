-- Per trace: from the earliest root, follow the last-ending direct child.
WITH RECURSIVE d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trace_id, span_id, parent_span_id, service_name, span_name, start_time_ns,
           end_time_ns, duration_ns,
           row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans)
  WHERE rn = 1),
c AS (SELECT trace_id, parent_span_id, arg_min(span_id, (-end_time_ns, span_id)) AS child
      FROM d WHERE parent_span_id IS NOT NULL AND parent_span_id <> '' GROUP BY 1, 2),
r AS (SELECT trace_id, arg_min(span_id, (start_time_ns, span_id)) AS root,
             arg_min(duration_ns, (start_time_ns, span_id)) AS duration_ns
      FROM d WHERE parent_span_id IS NULL OR parent_span_id = '' GROUP BY 1),
walk(trace_id, span_id, pos) AS (
  SELECT trace_id, root, 0 FROM r
  UNION ALL
  SELECT w.trace_id, c.child, w.pos + 1
  FROM walk w JOIN c ON c.trace_id = w.trace_id AND c.parent_span_id = w.span_id)
SELECT w.trace_id, r.root AS root_span_id, r.duration_ns,
       count(*) AS path_length,
       list(d.service_name ORDER BY w.pos) AS path_services,
       arg_max(d.span_name, w.pos) AS leaf_span_name
FROM walk w JOIN r USING (trace_id) JOIN d USING (trace_id, span_id)
GROUP BY w.trace_id, r.root, r.duration_ns
