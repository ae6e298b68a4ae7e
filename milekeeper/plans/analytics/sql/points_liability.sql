WITH months AS (
    SELECT loyalty_number, date_trunc('month', activity_date)::DATE AS month,
           sum(greatest(points_accumulated, 0)) AS earned,
           sum(greatest(points_redeemed, 0))::BIGINT AS redeemed,
           sum(greatest(dollar_cost_points_redeemed, 0)) AS cost
    FROM loaded_activity GROUP BY ALL
), closings AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS closing_month
    FROM months
), so_far AS (
    SELECT closing_month, month AS earned_month,
           least(earned, sum(earned) OVER (own ORDER BY month) - sum(redeemed) OVER own) AS points,
           (sum(cost) OVER everyone * 100)::DOUBLE
               / nullif(sum(redeemed) OVER everyone * 100, 0) AS price
    FROM months JOIN closings ON month <= closing_month
    WINDOW own AS (PARTITION BY closing_month, loyalty_number),
           everyone AS (PARTITION BY closing_month)
)
SELECT closing_month, earned_month, sum(points)::DECIMAL(28,2) AS open_points,
       count(*) AS holders, sum(points)::DOUBLE * any_value(price) AS liability
FROM so_far WHERE points > 0
GROUP BY ALL
