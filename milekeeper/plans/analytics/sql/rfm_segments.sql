WITH flyers AS (
    SELECT loyalty_number, clv, sum(total_flights)::BIGINT AS total_flights, count(*) OVER () AS n,
           datediff('month', max(activity_date),
                    (SELECT max(activity_date) FROM loaded_activity))::INT AS recency_months
    FROM loaded_members JOIN loaded_activity a USING (loyalty_number)
    WHERE a.total_flights > 0
    GROUP BY loyalty_number, clv
)
SELECT loyalty_number, recency_months, total_flights,
       (1 + 5 * (rank() OVER (ORDER BY recency_months DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_flights) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY clv) - 1) // n)::INT AS value_score
FROM flyers
