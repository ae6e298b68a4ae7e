-- uses: clean_activity, member_outcomes
SELECT *,
       CASE WHEN total_flights IS NULL OR distance IS NULL OR points_accumulated IS NULL
              OR points_redeemed IS NULL OR dollar_cost_points_redeemed IS NULL
            THEN 'null_value'
            WHEN greatest(total_flights, distance, points_redeemed) > 2147483647
              OR greatest(points_accumulated, dollar_cost_points_redeemed) >= 10000000000
            THEN 'out_of_bounds'
            WHEN loyalty_number NOT IN (
                SELECT loyalty_number FROM member_outcomes m WHERE m.outcome = 'loaded')
            THEN 'no_member'
            ELSE 'loaded' END AS outcome
FROM clean_activity
