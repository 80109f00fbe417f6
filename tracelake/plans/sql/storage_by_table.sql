-- Size and rows of each table's active parts, raw and readable.
WITH t AS (SELECT "table", sum(bytes_on_disk) AS size_bytes, sum(rows) AS rows
           FROM store_parts WHERE database = 'telemetry' AND active GROUP BY "table")
SELECT "table", size_bytes,
       CASE WHEN size_bytes >= 1024^4 THEN printf('%.2f TiB', round(size_bytes / 1024^4, 2))
            WHEN size_bytes >= 1024^3 THEN printf('%.2f GiB', round(size_bytes / 1024^3, 2))
            WHEN size_bytes >= 1024^2 THEN printf('%.2f MiB', round(size_bytes / 1024^2, 2))
            WHEN size_bytes >= 1024 THEN printf('%.2f KiB', round(size_bytes / 1024, 2))
            ELSE printf('%.2f B', round(size_bytes::DOUBLE, 2)) END AS size,
       rows,
       CASE WHEN rows >= 1000^4 THEN printf('%.2f trillion', round(rows / 1000^4, 2))
            WHEN rows >= 1000^3 THEN printf('%.2f billion', round(rows / 1000^3, 2))
            WHEN rows >= 1000^2 THEN printf('%.2f million', round(rows / 1000^2, 2))
            WHEN rows >= 1000 THEN printf('%.2f thousand', round(rows / 1000, 2))
            ELSE printf('%.2f', round(rows::DOUBLE, 2)) END AS rows_readable
FROM t ORDER BY size_bytes DESC, "table"
