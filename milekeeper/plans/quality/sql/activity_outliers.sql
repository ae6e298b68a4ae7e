WITH months AS (
    SELECT date_trunc('month', activity_date) AS month,
           list(distance::BIGINT ORDER BY distance) AS distances, count(*) AS n
    FROM loaded_activity WHERE distance > 0 GROUP BY ALL
), fences AS (
    SELECT month, distances[ceil(n / 4)::BIGINT] AS q1, distances[ceil(3 * n / 4)::BIGINT] AS q3,
           q3 + 3 * (q3 - q1) AS upper_fence
    FROM months
)
SELECT loyalty_number, activity_date, distance, upper_fence
FROM loaded_activity JOIN fences ON month = date_trunc('month', activity_date)
WHERE distance > upper_fence
