SELECT row_id,
       $key(loyalty_number) AS loyalty_number,
       $month(activity_year, activity_month) AS activity_date,
       $number(total_flights) AS total_flights,
       $number(distance) AS distance,
       $number(points_accumulated) AS points_accumulated,
       $number(points_redeemed) AS points_redeemed,
       $number(dollar_cost_points_redeemed) AS dollar_cost_points_redeemed
FROM raw_activity
