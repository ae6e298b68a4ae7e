SELECT row_id,
       last_value($text(table_name) IGNORE NULLS) OVER (ORDER BY row_id) AS table_name,
       $text(field_name) AS field,
       $text(description) AS description
FROM raw_dictionary
