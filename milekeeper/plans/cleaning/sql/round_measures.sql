-- uses: collapse_to_grain
SELECT loyalty_number, activity_date,
       $units(total_flights) AS total_flights,
       $units(distance) AS distance,
       $cents(points_accumulated) AS points_accumulated,
       $units(points_redeemed) AS points_redeemed,
       $cents(dollar_cost_points_redeemed) AS dollar_cost_points_redeemed
FROM collapse_to_grain
