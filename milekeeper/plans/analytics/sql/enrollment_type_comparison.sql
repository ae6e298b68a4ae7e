-- uses: standard_members, member_summary
SELECT enrollment_type, year(enrollment_date)::INT AS enrollment_year,
       count(*) AS member_count,
       $ratio(100 * count(cancellation_date), count(*))::DECIMAL(5,2) AS churn_rate_pct,
       $ratio(sum(clv), count(*))::DECIMAL(12,2) AS avg_clv,
       sum(total_flights)::BIGINT AS total_flights,
       $ratio(sum(total_flights), sum(months_recorded))::DECIMAL(12,2) AS avg_monthly_flights
FROM standard_members JOIN member_summary USING (loyalty_number)
GROUP BY ALL
