-- uses: member_records, activity_records
SELECT *, orphan_rows = 0 AS holds
FROM (
    SELECT 'raw_activity' AS child_table, 'raw_members' AS parent_table,
           count(loyalty_number) AS orphan_rows, count(DISTINCT loyalty_number) AS orphan_keys
    FROM activity_records ANTI JOIN member_records USING (loyalty_number)
    UNION ALL
    SELECT 'raw_activity', 'loaded_members', count(loyalty_number), count(DISTINCT loyalty_number)
    FROM activity_records ANTI JOIN loaded_members USING (loyalty_number)
    UNION ALL
    SELECT 'loaded_activity', 'loaded_members', count(*), count(DISTINCT loyalty_number)
    FROM loaded_activity ANTI JOIN loaded_members USING (loyalty_number)
)
