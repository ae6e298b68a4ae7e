-- uses: member_records, measure_values, keyed_activity, drop_orphans, calendar_records
WITH members AS (
    SELECT count(*) - count(DISTINCT row(m.loyalty_number)) AS duplicate_loyalty_number_rows_before,
           count(*) - count(m.loyalty_number) AS missing_loyalty_number_rows,
           count(*) FILTER (m.salary < 0) AS negative_salary_values,
           count(*) FILTER (m.clv < 0) AS negative_clv_values,
           count(*) - count(enrollment_date) AS invalid_enrollment_dates,
           count($number(cancellation_year)) - count(cancellation_date)
               AS invalid_cancellation_dates,
           count(*) - count($usable(m.salary)) AS salary_values_imputed,
           count(*) FILTER (cancellation_date < enrollment_date)
               AS cancellation_before_enrollment_rows
    FROM member_records m JOIN raw_members USING (row_id)
), activity AS (
    SELECT (SELECT count(*) - count(activity_date) FROM activity_records) AS invalid_activity_dates,
           (SELECT count(*) FROM keyed_activity) - count(*) AS orphan_loyalty_number_rows,
           count(*) - count(DISTINCT row(loyalty_number, activity_date))
               AS duplicate_customer_month_rows_aggregated
    FROM drop_orphans
), days AS (
    SELECT count(*) - count(date) AS invalid_date,
           count(*) - count(start_of_year) AS invalid_start_of_year,
           count(*) - count(start_of_quarter) AS invalid_start_of_quarter,
           count(*) - count(start_of_month) AS invalid_start_of_month
    FROM calendar_records
)
SELECT 'loyalty' AS table_name, name AS "check", value AS count FROM (UNPIVOT members ON COLUMNS(*))
UNION ALL SELECT 'activity', name, value FROM (UNPIVOT activity ON COLUMNS(*))
UNION ALL SELECT 'calendar', name, value FROM (UNPIVOT days ON COLUMNS(*))
UNION ALL
SELECT 'activity', 'negative_' || measure || '_values', count(*) FILTER (value < 0)
FROM measure_values GROUP BY measure
