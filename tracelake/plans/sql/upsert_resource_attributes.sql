-- Fixed resource attributes set on every log row.
SELECT * REPLACE (map_concat(resource_attributes,
                             MAP {'owner': 'team-a', 'host.name': 'gw.example'})
                  AS resource_attributes)
FROM log_records
