-- uses: clean_calendar
WITH periods AS (
    SELECT a.*, unnest(['year', 'quarter', 'month']) AS period_type,
           unnest([start_of_year, start_of_quarter, start_of_month]) AS period_start
    FROM loaded_activity a LEFT JOIN clean_calendar ON date = activity_date
)
SELECT period_type, period_start, count(*) AS row_count,
       sum(total_flights)::BIGINT AS total_flights,
       sum(distance)::BIGINT AS total_distance,
       count(DISTINCT loyalty_number) FILTER (total_flights > 0) AS flying_members
FROM periods
GROUP BY ALL
