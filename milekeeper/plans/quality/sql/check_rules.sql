-- uses: member_records, measure_values
SELECT 'activity' AS table_name, measure AS column_name,
       count(*) FILTER (value < 0) AS violations, min(row_id) FILTER (value < 0) AS first_row_id
FROM measure_values GROUP BY measure
UNION ALL SELECT 'loyalty', 'salary', count(*), min(row_id) FROM member_records WHERE salary < 0
UNION ALL SELECT 'loyalty', 'clv', count(*), min(row_id) FROM member_records WHERE clv < 0
UNION ALL
SELECT 'loyalty', 'cancellation_date', count(*), min(row_id)
FROM member_records WHERE cancellation_date < enrollment_date
