-- uses: dedupe_keep_first, drop_orphans, calendar_records, forward_fill
SELECT 'loyalty' AS table_name, row_id,
       CASE WHEN loyalty_number IS NULL THEN 'missing_key'
            WHEN enrollment_date IS NULL THEN 'invalid_date'
            WHEN row_id NOT IN (SELECT row_id FROM drop_incomplete) THEN 'missing_field'
            ELSE 'duplicate' END AS reason
FROM member_records ANTI JOIN dedupe_keep_first USING (row_id)
UNION ALL
SELECT 'activity', row_id,
       CASE WHEN loyalty_number IS NULL THEN 'missing_key'
            WHEN activity_date IS NULL THEN 'invalid_date'
            ELSE 'orphan' END
FROM activity_records ANTI JOIN drop_orphans USING (row_id)
UNION ALL
SELECT 'calendar', row_id, if(date IS NULL, 'invalid_date', 'duplicate') FROM calendar_records
QUALIFY date IS NULL OR row_id > min(row_id) OVER (PARTITION BY date)
UNION ALL
SELECT 'dictionary', row_id, 'duplicate' FROM forward_fill
QUALIFY row_id > min(row_id) OVER (PARTITION BY table_name, field, description)
