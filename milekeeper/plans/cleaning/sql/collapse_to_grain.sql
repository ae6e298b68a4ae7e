-- uses: keyed_activity
SELECT loyalty_number, activity_date,
       sum(total_flights) AS total_flights,
       sum(distance) AS distance,
       sum(points_accumulated) AS points_accumulated,
       sum(points_redeemed) AS points_redeemed,
       sum(dollar_cost_points_redeemed) AS dollar_cost_points_redeemed
FROM keyed_activity
GROUP BY ALL
