WITH sent AS (
    SELECT 'raw_members' AS table_name, name, value[1] AS cell, is_row
    FROM (UNPIVOT (SELECT row_id IS NOT NULL AS is_row, [COLUMNS(r.* EXCLUDE (row_id))]
                   FROM range(1) LEFT JOIN raw_members r ON true) ON COLUMNS(* EXCLUDE (is_row)))
    UNION ALL
    SELECT 'raw_activity', name, value[1], is_row
    FROM (UNPIVOT (SELECT row_id IS NOT NULL AS is_row,
                          [COLUMNS(r.* EXCLUDE (row_id, delivered_at))]
                   FROM range(1) LEFT JOIN raw_activity r ON true) ON COLUMNS(* EXCLUDE (is_row)))
), counted AS (
    SELECT table_name, name AS column_name, $text(cell) AS value, count(*) FILTER (is_row) AS n
    FROM sent GROUP BY ALL
)
SELECT table_name, column_name,
       sum(n)::BIGINT AS row_count,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY ALL
