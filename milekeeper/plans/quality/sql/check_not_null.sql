-- uses: member_records, activity_records, calendar_records, forward_fill
WITH present AS (
    SELECT 'loyalty' AS source, count(COLUMNS(* EXCLUDE (cancellation_date))) FROM member_records
    UNION ALL BY NAME SELECT 'activity' AS source, count(COLUMNS(*)) FROM activity_records
    UNION ALL BY NAME SELECT 'calendar' AS source, count(COLUMNS(*)) FROM calendar_records
    UNION ALL BY NAME SELECT 'dictionary' AS source, count(COLUMNS(*)) FROM forward_fill
)
SELECT source AS table_name, name AS column_name, row_id - value AS violations,
       row_id AS rows_checked
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (source, row_id)))
