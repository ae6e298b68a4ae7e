-- uses: keyed_activity
WITH totals AS (
    SELECT year(activity_date)::INT AS activity_year, loyalty_number, loyalty_card,
           sum(distance) AS total_distance
    FROM keyed_activity JOIN loaded_members USING (loyalty_number)
    WHERE distance IS NOT NULL
    GROUP BY ALL
)
SELECT activity_year, (row_number() OVER farthest)::INT AS place,
       loyalty_number, loyalty_card, total_distance
FROM totals
WINDOW farthest AS (PARTITION BY activity_year ORDER BY total_distance DESC, loyalty_number)
QUALIFY place <= 10
