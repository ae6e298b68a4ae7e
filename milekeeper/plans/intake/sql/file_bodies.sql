SELECT *, regexp_full_match(
           body, '("([^"]|"")*"|[^,"\r\n]*)((,|\r?\n)("([^"]|"")*"|[^,"\r\n]*))*') AS is_well_formed
FROM (SELECT *, regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', '') AS body FROM csv_files)
