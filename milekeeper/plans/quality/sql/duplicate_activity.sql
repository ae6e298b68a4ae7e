-- uses: activity_records
WITH marked AS (
    SELECT *, row_number() OVER (
               PARTITION BY loyalty_number, activity_date, total_flights, distance,
                            points_accumulated, points_redeemed, dollar_cost_points_redeemed
           ) > 1 AS is_copy
    FROM activity_records
    WHERE loyalty_number IS NOT NULL AND activity_date IS NOT NULL
)
SELECT loyalty_number, activity_date, count(*) AS row_count,
       count(*) FILTER (is_copy) AS copy_count,
       coalesce(sum(distance) FILTER (is_copy AND distance >= 0), 0) AS copied_distance
FROM marked
GROUP BY ALL HAVING count(*) > 1
