-- uses: forward_fill
SELECT min(table_name) AS table_name, min(field) AS field,
       count(DISTINCT row(table_name, field, description)) AS entry_count,
       min(row_id) AS first_row_id,
       count(DISTINCT description) > 1 AS descriptions_differ
FROM forward_fill
WHERE length(table_name) <= 100 AND length(field) <= 100 AND strlen(description) <= 65535
  AND '\N' NOT IN (table_name, field, description)
GROUP BY $fold(table_name), $fold(field)
HAVING entry_count > 1
