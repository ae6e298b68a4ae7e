-- uses: calendar_records
SELECT * EXCLUDE (row_id) FROM calendar_records
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY row_id) = 1
