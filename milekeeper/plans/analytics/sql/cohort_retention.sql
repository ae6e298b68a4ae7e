-- uses: membership_months
SELECT date_trunc('month', enrollment_date)::DATE AS cohort_month,
       datediff('month', enrollment_date, month_start)::INT AS age_months,
       count(*) AS cohort_size,
       count(*) FILTER (coalesce(cancellation_date > last_day(month_start), true)) AS retained,
       $ratio(100 * retained, cohort_size)::DECIMAL(5,2) AS retention_pct
FROM loaded_members JOIN membership_months ON enrollment_date <= last_day(month_start)
GROUP BY cohort_month, age_months
