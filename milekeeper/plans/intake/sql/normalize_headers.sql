-- uses: file_cells
WITH headers AS (
    SELECT file_id, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS raw_name
    FROM file_cells WHERE record_no = 0
), names AS (
    SELECT *, lower(trim(regexp_replace(raw_name, '[^0-9A-Za-z]+', '_', 'g'), '_')) AS clean_name
    FROM headers
)
SELECT *, clean_name <> '' AND count(*) OVER (PARTITION BY file_id, clean_name) = 1 AS usable
FROM names
