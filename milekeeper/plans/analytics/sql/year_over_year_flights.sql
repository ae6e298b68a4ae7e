-- uses: standard_members
WITH months AS (
    SELECT province, date_trunc('month', activity_date)::DATE AS month_start,
           sum(total_flights)::BIGINT AS flights
    FROM loaded_activity JOIN standard_members USING (loyalty_number)
    GROUP BY ALL
)
SELECT m.province, m.month_start, m.flights AS total_flights, p.flights AS prior_year_flights,
       $ratio(100 * (m.flights - p.flights), p.flights) AS growth_pct
FROM months m
LEFT JOIN months p ON p.province = m.province AND p.month_start = m.month_start - INTERVAL 1 YEAR
