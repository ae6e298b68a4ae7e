-- uses: forward_fill
SELECT DISTINCT table_name, field, description FROM forward_fill
