SELECT loyalty_number,
       if(cancellation_date IS NULL, 'Active', 'Churned') AS member_status,
       count(activity_date) AS months_recorded,
       count(*) FILTER (total_flights > 0) AS months_flown,
       min(activity_date) FILTER (total_flights > 0) AS first_flight_date,
       max(activity_date) FILTER (total_flights > 0) AS last_flight_date,
       coalesce(sum(total_flights), 0)::BIGINT AS total_flights,
       coalesce(sum(distance), 0)::BIGINT AS total_distance,
       coalesce(sum(points_accumulated), 0)::DECIMAL(28,2) AS points_earned,
       coalesce(sum(points_redeemed), 0)::BIGINT AS points_redeemed,
       coalesce(sum(dollar_cost_points_redeemed), 0)::DECIMAL(28,2) AS redemption_cost
FROM loaded_members LEFT JOIN loaded_activity USING (loyalty_number)
GROUP BY ALL
