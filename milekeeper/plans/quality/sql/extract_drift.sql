-- uses: clean_members, clean_activity
WITH members AS (
    SELECT true AS is_stored, * FROM loaded_members
    UNION ALL BY NAME SELECT false AS is_stored, * FROM clean_members
    UNION ALL BY NAME SELECT NULL AS is_stored
), months AS (
    SELECT true AS is_stored, * FROM loaded_activity
    UNION ALL BY NAME SELECT false AS is_stored, * FROM clean_activity
    UNION ALL BY NAME SELECT NULL AS is_stored
), texts AS (
    SELECT is_stored, column_name, label FROM members
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (
        country, province, city, postal_code, gender, education, marital_status, loyalty_card,
        enrollment_type))
), numbers AS (
    SELECT 'loyalty' AS table_name, * FROM (
        SELECT is_stored, salary, clv,
               (COLUMNS('_date') - DATE '1970-01-01')::DECIMAL(28,2) FROM members
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (salary, clv, enrollment_date, cancellation_date))
    UNION ALL
    SELECT 'activity', * FROM (
        SELECT is_stored, COLUMNS('flights|distance|points')::DECIMAL(28,2) FROM months
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        total_flights, distance, points_accumulated, points_redeemed, dollar_cost_points_redeemed))
), counts AS (
    SELECT table_name, column_name, x, min(label) IS NULL AND x IS NULL AS is_null,
           count(*) FILTER (WHERE is_stored) AS s, count(*) FILTER (WHERE NOT is_stored) AS e
    FROM (FROM numbers UNION ALL BY NAME SELECT 'loyalty' AS table_name, * FROM texts)
    GROUP BY table_name, column_name, x, $fold(label)
), shares AS (
    SELECT *, s / sum(s) OVER whole - e / sum(e) OVER whole AS gap,
           sum(s) OVER up_to / sum(s) OVER whole - sum(e) OVER up_to / sum(e) OVER whole AS lead,
           x NOT BETWEEN min(x) FILTER (WHERE s > 0) OVER whole
                     AND max(x) FILTER (WHERE s > 0) OVER whole AS is_outside
    FROM counts
    WINDOW whole AS (PARTITION BY table_name, column_name, is_null), up_to AS (whole ORDER BY x)
)
SELECT table_name, column_name,
       sum(if(is_null, 0, s))::BIGINT AS stored_count,
       sum(if(is_null, 0, e))::BIGINT AS extract_count,
       sum(if(is_null, s, 0))::BIGINT AS stored_nulls,
       sum(if(is_null, e, 0))::BIGINT AS extract_nulls,
       CASE WHEN least(stored_count, extract_count) > 0
            THEN sum(if(NOT is_null AND coalesce(is_outside, s = 0), e, 0))::BIGINT
       END AS new_values,
       CASE WHEN least(stored_count, extract_count) = 0 THEN NULL
            WHEN count(x) > 0 THEN max(abs(lead)) FILTER (WHERE NOT is_null)
            ELSE sum(abs(gap)) FILTER (WHERE NOT is_null) / 2
       END AS drift
FROM shares GROUP BY table_name, column_name
