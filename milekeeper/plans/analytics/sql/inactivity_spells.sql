-- Every observed month from a member's first flight on is listed, and idle runs are then grouped.
WITH flying AS (
    SELECT DISTINCT loyalty_number, date_trunc('month', activity_date)::DATE AS month, 1 AS flew
    FROM loaded_activity WHERE total_flights > 0
), spans AS (
    SELECT loyalty_number, min(month) AS since,
           least(cancellation_date, (SELECT max(activity_date) FROM loaded_activity)) AS until
    FROM loaded_members JOIN flying USING (loyalty_number)
    GROUP BY loyalty_number, cancellation_date
), observed AS (
    SELECT loyalty_number, until,
           unnest(generate_series(since, until, INTERVAL 1 MONTH))::DATE AS month
    FROM spans
), runs AS (
    SELECT *, count(flew) OVER (PARTITION BY loyalty_number ORDER BY month) AS run
    FROM observed LEFT JOIN flying USING (loyalty_number, month)
)
SELECT loyalty_number, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS idle_months, last_day(max(month)) < until AS resumed
FROM runs WHERE flew IS NULL
GROUP BY loyalty_number, run, until HAVING count(*) >= 3
