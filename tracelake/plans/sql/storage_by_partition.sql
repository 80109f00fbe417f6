-- Size and rows per partition of the span table, newest first.
WITH t AS (SELECT "partition", sum(bytes_on_disk) AS size_bytes, sum(rows) AS rows
           FROM store_parts WHERE database = 'telemetry' AND "table" = 'spans'
           GROUP BY "partition")
SELECT "partition", size_bytes,
       CASE WHEN size_bytes >= 1024^4 THEN printf('%.2f TiB', round(size_bytes / 1024^4, 2))
            WHEN size_bytes >= 1024^3 THEN printf('%.2f GiB', round(size_bytes / 1024^3, 2))
            WHEN size_bytes >= 1024^2 THEN printf('%.2f MiB', round(size_bytes / 1024^2, 2))
            WHEN size_bytes >= 1024 THEN printf('%.2f KiB', round(size_bytes / 1024, 2))
            ELSE printf('%.2f B', round(size_bytes::DOUBLE, 2)) END AS size,
       rows
FROM t ORDER BY "partition" DESC
