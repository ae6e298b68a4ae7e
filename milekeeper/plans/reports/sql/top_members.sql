WITH totals AS (
    SELECT loyalty_number, sum(total_flights)::BIGINT AS total_flights,
           sum(distance)::BIGINT AS total_distance
    FROM loaded_activity GROUP BY ALL
)
SELECT loyalty_number, city, province, loyalty_card, clv, total_flights, total_distance
FROM loaded_members JOIN totals USING (loyalty_number)
QUALIFY row_number() OVER (ORDER BY total_distance DESC, loyalty_number) <= 10
