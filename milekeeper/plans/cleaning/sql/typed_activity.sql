-- uses: activity_records
WITH sent AS (
    SELECT row_id, list_count([$text(total_flights), $text(distance), $text(points_accumulated),
                               $text(points_redeemed), $text(dollar_cost_points_redeemed)]) AS cells
    FROM raw_activity
), typed AS (
    SELECT *, [total_flights, distance, points_accumulated, points_redeemed,
               dollar_cost_points_redeemed] AS numbers
    FROM activity_records
)
SELECT row_id, loyalty_number, activity_date,
       $usable(total_flights) AS total_flights,
       $usable(distance) AS distance,
       $usable(points_accumulated) AS points_accumulated,
       $usable(points_redeemed) AS points_redeemed,
       $usable(dollar_cost_points_redeemed) AS dollar_cost_points_redeemed,
       len([n FOR n IN numbers IF n < 0])::INT AS negative_measures,
       (cells - list_count(numbers))::INT AS unreadable_measures
FROM typed JOIN sent USING (row_id)
