SELECT year(enrollment_date)::INT AS enrollment_cohort_year,
       count(*) AS total_enrolled,
       count(cancellation_date) AS total_cancelled,
       $ratio(100 * total_cancelled, total_enrolled)::DECIMAL(5,2) AS churn_rate_pct
FROM loaded_members
GROUP BY enrollment_cohort_year
