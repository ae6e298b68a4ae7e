SELECT loyalty_number, activity_date,
       (points_accumulated - points_redeemed)::DECIMAL(28,2) AS net_points,
       (sum(net_points) OVER so_far)::DECIMAL(28,2) AS balance,
       balance < 0 AS overdrawn
FROM loaded_activity
WINDOW so_far AS (PARTITION BY loyalty_number ORDER BY activity_date)
