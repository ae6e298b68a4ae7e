-- uses: merge_members, merge_activity, latest_changes
WITH uncontested AS (
    SELECT * FROM latest_changes
    WHERE old_number IN (SELECT loyalty_number FROM merge_members)
    QUALIFY count(*) OVER (PARTITION BY new_number) = 1
), applied AS (
    SELECT * FROM uncontested
    WHERE new_number NOT IN (SELECT loyalty_number FROM merge_members)
      AND new_number NOT IN (SELECT loyalty_number FROM merge_activity)
), refreshed AS (
    SELECT coalesce(new_number, m.loyalty_number) AS loyalty_number,
           m.loyalty_number AS previous_number, m.merge_action, loyalty_card, clv,
           cancellation_date,
           count(activity_date) AS activity_rows,
           count(*) FILTER (WHERE a.merge_action IN ('inserted', 'updated')) AS changed_rows,
           coalesce(sum(total_flights), 0)::BIGINT AS total_flights,
           coalesce(sum(distance), 0)::BIGINT AS total_distance
    FROM merge_members m
    LEFT JOIN applied ON old_number = m.loyalty_number
    LEFT JOIN merge_activity a ON a.loyalty_number = m.loyalty_number
    GROUP BY ALL
)
SELECT * FROM refreshed r
WHERE activity_rows > 0
   OR NOT EXISTS (FROM delete_requests d WHERE d.loyalty_number = r.loyalty_number)
