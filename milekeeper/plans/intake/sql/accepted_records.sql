-- uses: validate_csv_files
-- The usable records of the accepted files, each as a map from column name to cell.
SELECT file_id, feed, record_no, map(names, list_resize(cells, len(names))) AS cell
FROM validate_csv_files
JOIN csv_files USING (file_id) JOIN file_headers USING (file_id) JOIN file_cells USING (file_id)
WHERE status = 'ok' AND record_no > 0 AND len(cells) <= len(names)
