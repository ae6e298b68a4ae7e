-- uses: keyed_activity
SELECT activity_date,
       CASE WHEN delivered_at IS NULL THEN 'untimed'
            WHEN delivered_at >= activity_date + INTERVAL 1 MONTH + INTERVAL 10 DAY THEN 'late'
            ELSE 'on_time' END AS arrival,
       count(*) AS row_count,
       coalesce(sum(a.total_flights), 0) AS total_flights,
       coalesce(sum(a.distance), 0) AS total_distance
FROM keyed_activity a JOIN raw_activity USING (row_id)
GROUP BY ALL
