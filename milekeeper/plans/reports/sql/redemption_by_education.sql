SELECT min(education) AS education,
       sum(points_accumulated)::DECIMAL(28,2) AS total_points_earned,
       sum(points_redeemed)::BIGINT AS total_points_redeemed,
       sum(dollar_cost_points_redeemed)::DECIMAL(28,2) AS total_redemption_cost_usd,
       $ratio(100 * sum(points_redeemed), sum(points_accumulated)) AS redemption_rate_pct
FROM loaded_activity JOIN loaded_members USING (loyalty_number)
GROUP BY $fold(education)
