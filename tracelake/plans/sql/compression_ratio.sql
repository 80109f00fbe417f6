-- Uncompressed over compressed bytes of each table's active parts.
SELECT "table",
       CASE WHEN sum(data_compressed_bytes) = 0 THEN NULL
            ELSE round_even(sum(data_uncompressed_bytes) / sum(data_compressed_bytes), 2)
       END AS ratio
FROM store_parts WHERE database = 'telemetry' AND active
GROUP BY "table"
