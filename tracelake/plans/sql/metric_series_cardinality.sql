-- Distinct attribute sets and points per metric, service and UTC day.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, metric_name, service_name,
       count(DISTINCT list_sort(map_entries(attributes))) AS series,
       count(*) AS points
FROM metric_points
GROUP BY 1, 2, 3
