-- Self time per service and operation: time that no direct child covers.
-- Between neighbouring starts and ends of children, a stretch is covered if any child spans it.
WITH d AS (SELECT * EXCLUDE (rn) FROM (
             SELECT trace_id, span_id, parent_span_id, service_name, span_name, start_time_ns, end_time_ns, duration_ns,
                    row_number() OVER (PARTITION BY trace_id, span_id) AS rn FROM spans)
           WHERE rn = 1),
c AS (SELECT p.trace_id, p.span_id, greatest(k.start_time_ns, p.start_time_ns) AS s, least(k.end_time_ns, p.end_time_ns) AS e
      FROM d k JOIN d p ON p.trace_id = k.trace_id AND p.span_id = k.parent_span_id
      WHERE k.parent_span_id <> '' AND least(k.end_time_ns, p.end_time_ns) > greatest(k.start_time_ns, p.start_time_ns)),
edges AS (SELECT trace_id, span_id, s AS t, 1 AS step FROM c UNION ALL SELECT trace_id, span_id, e, -1 FROM c),
at_time AS (SELECT trace_id, span_id, t, sum(step) AS step FROM edges GROUP BY ALL),
stretches AS (SELECT trace_id, span_id, lead(t) OVER w - t AS length, sum(step) OVER w AS running
              FROM at_time WINDOW w AS (PARTITION BY trace_id, span_id ORDER BY t)),
covered AS (SELECT trace_id, span_id, sum(length) AS children FROM stretches WHERE running > 0 GROUP BY ALL)
SELECT service_name, span_name, count(*) AS span_count,
       sum(duration_ns)::BIGINT AS total_duration_ns,
       sum(duration_ns - coalesce(children, 0))::BIGINT AS self_duration_ns,
       CASE WHEN sum(duration_ns) > 0
            THEN sum(duration_ns - coalesce(children, 0))::DOUBLE / sum(duration_ns) END AS self_share
FROM d LEFT JOIN covered USING (trace_id, span_id)
GROUP BY 1, 2
