-- uses: member_records, measure_values, forward_fill
WITH members AS (
    SELECT count(*) FILTER (length(country) > 100) AS country,
           count(*) FILTER (length(province) > 100) AS province,
           count(*) FILTER (length(city) > 100) AS city,
           count(*) FILTER (length(postal_code) > 20) AS postal_code,
           count(*) FILTER (length(gender) > 20) AS gender,
           count(*) FILTER (length(education) > 50) AS education,
           count(*) FILTER (abs($cents(salary)) >= 10000000000) AS salary,
           count(*) FILTER (length(marital_status) > 30) AS marital_status,
           count(*) FILTER (length(loyalty_card) > 30) AS loyalty_card,
           count(*) FILTER (abs($cents(clv)) >= 10000000000) AS clv,
           count(*) FILTER (length(enrollment_type) > 50) AS enrollment_type
    FROM member_records
), entries AS (
    SELECT count(*) FILTER (length(table_name) > 100) AS table_name,
           count(*) FILTER (length(field) > 100) AS field,
           count(*) FILTER (strlen(description) > 65535) AS description
    FROM forward_fill
)
SELECT 'loyalty' AS table_name, name AS column_name, value AS violations
FROM (UNPIVOT members ON COLUMNS(*))
UNION ALL SELECT 'dictionary', name, value FROM (UNPIVOT entries ON COLUMNS(*))
UNION ALL
SELECT 'activity', measure,
       count(*) FILTER (if(measure IN ('points_accumulated', 'dollar_cost_points_redeemed'),
                           abs($cents(value)) >= 10000000000,
                           $units(value) NOT BETWEEN -2147483648 AND 2147483647))
FROM measure_values GROUP BY measure
