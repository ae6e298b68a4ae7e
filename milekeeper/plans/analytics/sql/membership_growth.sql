-- uses: membership_months
WITH events AS (
    SELECT month_start,
           (SELECT count(*) FROM loaded_members
            WHERE date_trunc('month', enrollment_date) = month_start) AS enrolled,
           (SELECT count(*) FROM loaded_members
            WHERE date_trunc('month', cancellation_date) = month_start) AS cancelled
    FROM membership_months
), sizes AS (
    SELECT *, (sum(enrolled - cancelled) OVER (ORDER BY month_start))::BIGINT AS active_at_end
    FROM events
)
SELECT * EXCLUDE (base), if(base > 0, $ratio(100 * cancelled, base), NULL) AS churn_rate_pct
FROM (SELECT *, lag(active_at_end) OVER (ORDER BY month_start) AS base FROM sizes)
