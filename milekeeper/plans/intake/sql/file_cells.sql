-- uses: file_bodies
-- The cells of every record of the well-formed files. The header is record 0.
WITH files AS (
    SELECT file_id, regexp_extract_all(body, '("[^"]*"|[^"\r\n])+') AS records
    FROM file_bodies WHERE is_well_formed
), numbered AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM files
)
SELECT file_id, record_no,
       [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || record, ',("([^"]|"")*"|[^,"]*)', 1)] AS cells
FROM numbered
