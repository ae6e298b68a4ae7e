-- uses: clean_members, clean_activity, clean_calendar, clean_dictionary
SELECT 'loyalty' AS table_name, count(*) AS row_count FROM clean_members
UNION ALL SELECT 'activity', count(*) FROM clean_activity
UNION ALL SELECT 'calendar', count(*) FROM clean_calendar
UNION ALL SELECT 'dictionary', count(*) FROM clean_dictionary
