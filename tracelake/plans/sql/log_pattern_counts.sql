-- Log records per service and first-line template, with the smallest body.
WITH t AS (
  SELECT service_name, body,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           split_part(body, chr(10), 1),
           '"[^"]*"', '"<s>"', 'g'),
           '''[^'']*''', '''<s>''', 'g'),
           '\b[0-9a-fA-F]{8,}\b', '<id>', 'g'),
           '[0-9]+(\.[0-9]+)?', '<n>', 'g') AS template
  FROM log_records)
SELECT service_name, template, count(*) AS log_count, min(body) AS example
FROM t GROUP BY 1, 2
