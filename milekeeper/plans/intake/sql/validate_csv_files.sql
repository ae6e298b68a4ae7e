-- uses: file_headers
WITH feeds(feed, required) AS (
    VALUES ('members', ['loyalty_number', 'country', 'province', 'city', 'postal_code', 'gender',
                        'education', 'salary', 'marital_status', 'loyalty_card', 'clv',
                        'enrollment_type', 'enrollment_year', 'enrollment_month',
                        'cancellation_year', 'cancellation_month']),
           ('activity', ['loyalty_number', 'year', 'month', 'total_flights', 'distance',
                         'points_accumulated', 'points_redeemed', 'dollar_cost_points_redeemed'])
), judged AS (
    SELECT file_id, len(names) AS width,
           list_sort([name FOR name IN required IF NOT list_contains(names, name)]) AS missing,
           CASE WHEN required IS NULL THEN 'unknown_feed'
                WHEN NOT is_well_formed THEN 'malformed'
                WHEN names IS NULL THEN 'empty'
                WHEN NOT is_usable THEN 'bad_header'
                WHEN NOT list_has_all(names, required) THEN 'missing_columns'
                ELSE 'ok' END AS status
    FROM file_bodies LEFT JOIN feeds USING (feed) LEFT JOIN file_headers USING (file_id)
)
SELECT file_id, status,
       if(status = 'missing_columns', array_to_string(missing, ','), NULL) AS missing_names,
       if(status = 'ok', max(record_no), NULL) AS record_count,
       if(status = 'ok', count(*) FILTER (len(cells) < width), NULL) AS short_records,
       if(status = 'ok', count(*) FILTER (len(cells) > width), NULL) AS long_records
FROM judged LEFT JOIN file_cells USING (file_id)
GROUP BY file_id, status, missing
