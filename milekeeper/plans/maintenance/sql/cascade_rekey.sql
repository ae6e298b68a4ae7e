-- uses: latest_changes
WITH uncontested AS (
    SELECT * FROM latest_changes
    WHERE old_number IN (SELECT loyalty_number FROM loaded_members)
    QUALIFY count(*) OVER (PARTITION BY new_number) = 1
), applied AS (
    SELECT * FROM uncontested
    WHERE new_number NOT IN (SELECT loyalty_number FROM loaded_members)
      AND new_number NOT IN (SELECT loyalty_number FROM loaded_activity)
)
SELECT coalesce(new_number, a.loyalty_number) AS loyalty_number, activity_date,
       a.loyalty_number AS previous_number, a.* EXCLUDE (loyalty_number, activity_date)
FROM loaded_activity a LEFT JOIN applied ON old_number = a.loyalty_number
