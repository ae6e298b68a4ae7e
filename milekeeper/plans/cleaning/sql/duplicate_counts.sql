-- uses: member_records, activity_records
SELECT *, row_count - distinct_keys AS surplus_rows
FROM (
    SELECT 'loyalty' AS table_name, count(*) AS row_count,
           count(DISTINCT row(loyalty_number)) AS distinct_keys
    FROM member_records
    UNION ALL
    SELECT 'activity', count(*), count(DISTINCT row(loyalty_number, activity_date))
    FROM activity_records
)
