-- Every span event as its own row.
SELECT trace_id, span_id, service_name, e.timestamp AS event_time, e.name AS event_name,
       e.attributes AS event_attributes
FROM (SELECT trace_id, span_id, service_name, unnest(events) AS e FROM spans)
