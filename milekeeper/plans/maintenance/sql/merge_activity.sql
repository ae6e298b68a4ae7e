-- uses: clean_activity, merge_members
WITH narrowed AS (
    SELECT loyalty_number, activity_date,
           try_cast(total_flights AS INT) AS total_flights,
           try_cast(distance AS INT) AS distance,
           try_cast(points_accumulated AS DECIMAL(12,2)) AS points_accumulated,
           try_cast(points_redeemed AS INT) AS points_redeemed,
           try_cast(dollar_cost_points_redeemed AS DECIMAL(12,2)) AS dollar_cost_points_redeemed
    FROM clean_activity SEMI JOIN merge_members USING (loyalty_number)
), incoming AS (
    SELECT * FROM narrowed WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, 'kept' AS merge_action
FROM loaded_activity ANTI JOIN incoming USING (loyalty_number, activity_date)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN loaded_activity USING (loyalty_number, activity_date)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM loaded_activity)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM loaded_activity)
SEMI JOIN loaded_activity USING (loyalty_number, activity_date)
