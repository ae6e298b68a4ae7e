SELECT datediff('month', activity_date, cancellation_date)::INT AS months_before,
       count(*) AS row_count,
       $ratio(sum(total_flights), row_count)::DECIMAL(12,2) AS avg_flights,
       $ratio(sum(points_redeemed), row_count)::DECIMAL(12,2) AS avg_points_redeemed,
       $ratio(100 * count_if(total_flights > 0), row_count)::DECIMAL(5,2) AS flying_pct
FROM loaded_activity JOIN loaded_members USING (loyalty_number)
WHERE months_before BETWEEN 0 AND 11
GROUP BY months_before
