-- Traces far larger or deeper than the median of their root operation.
WITH RECURSIVE once AS (
  SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, parent_span_id, service_name, span_name, start_time_ns
  FROM spans),
tree AS (
  SELECT trace_id, span_id, 0 AS depth FROM once o
  WHERE NOT EXISTS (SELECT 1 FROM once p WHERE p.trace_id = o.trace_id AND p.span_id = o.parent_span_id)
  UNION ALL
  SELECT c.trace_id, c.span_id, t.depth + 1
  FROM tree t JOIN once c ON c.trace_id = t.trace_id AND c.parent_span_id = t.span_id),
sizes AS (
  SELECT trace_id, count(*) AS span_count,
         coalesce(arg_min(service_name, (start_time_ns, span_id))
                  FILTER (WHERE parent_span_id IS NULL OR parent_span_id = ''), '') AS root_service_name,
         coalesce(arg_min(span_name, (start_time_ns, span_id))
                  FILTER (WHERE parent_span_id IS NULL OR parent_span_id = ''), '') AS root_span_name
  FROM once GROUP BY trace_id),
depths AS (SELECT trace_id, max(depth) AS depth FROM tree GROUP BY trace_id),
usual AS (
  SELECT trace_id, root_service_name, root_span_name, span_count, coalesce(depth, 0) AS depth,
         median(span_count) OVER w AS usual_span_count, median(coalesce(depth, 0)) OVER w AS usual_depth
  FROM sizes LEFT JOIN depths USING (trace_id)
  WINDOW w AS (PARTITION BY root_service_name, root_span_name))
SELECT * FROM usual
WHERE span_count > 3 * usual_span_count OR depth > 3 * greatest(usual_depth, 1)
