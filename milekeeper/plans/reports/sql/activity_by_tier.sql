SELECT min(loyalty_card) AS loyalty_card,
       sum(total_flights)::BIGINT AS aggregate_flights,
       sum(distance)::BIGINT AS total_distance_miles,
       $ratio(sum(distance), count(*))::DECIMAL(12,2) AS avg_distance_per_period
FROM loaded_activity JOIN loaded_members USING (loyalty_number)
GROUP BY $fold(loyalty_card)
