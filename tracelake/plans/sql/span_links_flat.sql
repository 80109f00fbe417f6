-- Every span link, flagged when the linked span is stored.
WITH l AS (SELECT trace_id, span_id, unnest(links) AS k FROM spans),
ids AS (SELECT DISTINCT trace_id, span_id FROM spans)
SELECT l.trace_id, l.span_id, l.k.trace_id AS linked_trace_id, l.k.span_id AS linked_span_id,
       l.k.trace_state AS trace_state,
       EXISTS (SELECT 1 FROM ids WHERE ids.trace_id = l.k.trace_id
               AND ids.span_id = l.k.span_id) AS linked_found
FROM l
