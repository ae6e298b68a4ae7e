-- uses: member_records, activity_records, calendar_records, forward_fill
WITH keys AS (
    SELECT 'loyalty' AS table_name, loyalty_number::VARCHAR AS key FROM member_records
    UNION ALL SELECT 'activity', loyalty_number || '/' || activity_date FROM activity_records
    UNION ALL SELECT 'calendar', date::VARCHAR FROM calendar_records
    UNION ALL SELECT 'dictionary', md5($fold(table_name)) || $fold(field) FROM forward_fill
), copies AS (
    SELECT table_name, key, count(*) AS n FROM keys GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
       count(key) FILTER (n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (key IS NOT NULL), 0)::BIGINT AS surplus_rows,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM (VALUES ('loyalty'), ('activity'), ('calendar'), ('dictionary')) tables(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
