-- Server spans per UTC minute, service and HTTP route.
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 60000000) / 1e6) AS timestamp,
       service_name,
       coalesce(attributes['http.route'], '') AS http_route,
       count(*) AS request_count
FROM spans
WHERE span_kind = 'server'
GROUP BY 1, 2, 3
