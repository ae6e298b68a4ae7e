-- uses: member_records, dedupe_keep_first
WITH versions AS (
    SELECT * EXCLUDE (row_id), count(*) AS copies FROM member_records GROUP BY ALL
), cells AS (
    SELECT loyalty_number, [COLUMNS(* EXCLUDE (row_id, loyalty_number))::VARCHAR]
    FROM member_records
), conflicts AS (
    SELECT loyalty_number, name FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (loyalty_number)))
    GROUP BY ALL HAVING count(DISTINCT value) > 1
)
SELECT loyalty_number, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
       (SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM conflicts c WHERE c.loyalty_number = v.loyalty_number) AS conflicting_columns,
       (SELECT row_id FROM dedupe_keep_first k
        WHERE k.loyalty_number = v.loyalty_number) AS kept_row_id
FROM versions v
WHERE loyalty_number IS NOT NULL
GROUP BY loyalty_number HAVING sum(copies) > 1
