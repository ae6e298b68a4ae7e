-- uses: activity_records
SELECT row_id, loyalty_number, activity_date,
       $usable(total_flights) AS total_flights,
       $usable(distance) AS distance,
       $usable(points_accumulated) AS points_accumulated,
       $usable(points_redeemed) AS points_redeemed,
       $usable(dollar_cost_points_redeemed) AS dollar_cost_points_redeemed
FROM activity_records
WHERE loyalty_number IS NOT NULL AND activity_date IS NOT NULL
