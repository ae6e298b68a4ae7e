-- uses: drop_incomplete
SELECT * FROM drop_incomplete
QUALIFY row_number() OVER (PARTITION BY loyalty_number ORDER BY row_id) = 1
