-- uses: member_outcomes, activity_outcomes, clean_calendar, clean_dictionary
WITH entries AS (
    SELECT *,
           CASE WHEN coalesce('\N' IN (table_name, field, description), true) THEN 'null_value'
                WHEN greatest(length(table_name), length(field)) > 100
                  OR strlen(description) > 65535
                THEN 'out_of_bounds' END AS refusal
    FROM clean_dictionary
), outcomes AS (
    SELECT 'loyalty' AS table_name, outcome FROM member_outcomes
    UNION ALL SELECT 'activity', outcome FROM activity_outcomes
    UNION ALL
    SELECT 'calendar',
           if(start_of_year IS NULL OR start_of_quarter IS NULL OR start_of_month IS NULL,
              'null_value', 'loaded')
    FROM clean_calendar
    UNION ALL
    SELECT 'dictionary', coalesce(refusal, if(row_number() OVER key = 1, 'loaded', 'duplicate_key'))
    FROM entries WINDOW key AS (PARTITION BY refusal, $fold(table_name), $fold(field))
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
