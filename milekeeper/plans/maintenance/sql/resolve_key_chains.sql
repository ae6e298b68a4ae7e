-- uses: latest_changes
-- Walks backwards from the ends of the chains. Whatever is never reached has no end.
WITH RECURSIVE ending AS (
    SELECT old_number, new_number AS final_number, 1::BIGINT AS hops FROM latest_changes
    WHERE new_number NOT IN (SELECT old_number FROM latest_changes)
    UNION ALL
    SELECT c.old_number, final_number, hops + 1
    FROM ending e JOIN latest_changes c ON c.new_number = e.old_number
)
SELECT old_number, final_number, hops, hops IS NULL AS cyclic
FROM latest_changes LEFT JOIN ending USING (old_number)
