-- uses: normalize_headers
SELECT file_id, list(clean_name ORDER BY column_no) AS names, bool_and(usable) AS is_usable
FROM normalize_headers GROUP BY file_id
