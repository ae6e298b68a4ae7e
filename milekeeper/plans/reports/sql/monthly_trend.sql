SELECT year(activity_date)::INT AS activity_year,
       month(activity_date)::INT AS activity_month,
       sum(total_flights)::BIGINT AS total_flights_booked,
       sum(distance)::BIGINT AS total_flight_distance
FROM loaded_activity
GROUP BY ALL
