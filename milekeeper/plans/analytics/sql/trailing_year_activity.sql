SELECT a.loyalty_number, a.activity_date, count(*)::INT AS months_recorded,
       sum(b.total_flights)::BIGINT AS flights_12m,
       sum(b.distance)::BIGINT AS distance_12m,
       sum(b.points_accumulated)::DECIMAL(28,2) AS points_12m
FROM loaded_activity a JOIN loaded_activity b USING (loyalty_number)
WHERE datediff('month', b.activity_date, a.activity_date) BETWEEN 0 AND 11
GROUP BY ALL
