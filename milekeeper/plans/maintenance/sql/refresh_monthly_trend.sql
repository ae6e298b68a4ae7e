-- uses: merge_activity, monthly_trend
WITH recomputed AS (
    SELECT year(activity_date)::INT AS activity_year, month(activity_date)::INT AS activity_month,
           sum(total_flights)::BIGINT AS flights, sum(distance)::BIGINT AS distance,
           count(*) FILTER (merge_action IN ('inserted', 'updated')) AS changed_rows
    FROM merge_activity GROUP BY ALL
)
SELECT activity_year, activity_month,
       flights AS total_flights_booked, distance AS total_flight_distance,
       flights - coalesce(stored.total_flights_booked, 0) AS flights_change,
       distance - coalesce(stored.total_flight_distance, 0) AS distance_change,
       changed_rows
FROM recomputed LEFT JOIN monthly_trend stored USING (activity_year, activity_month)
