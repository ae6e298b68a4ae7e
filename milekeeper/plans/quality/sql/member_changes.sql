-- uses: clean_members
WITH stored AS (
    SELECT loyalty_number, [COLUMNS(* EXCLUDE (loyalty_number))::VARCHAR] FROM loaded_members
), sent AS (
    SELECT loyalty_number, [COLUMNS(* EXCLUDE (loyalty_number))::VARCHAR] FROM clean_members
)
SELECT loyalty_number, name AS column_name, o.value[1] AS old_value, n.value[1] AS new_value
FROM (UNPIVOT stored ON COLUMNS(* EXCLUDE (loyalty_number))) o
JOIN (UNPIVOT sent ON COLUMNS(* EXCLUDE (loyalty_number))) n USING (loyalty_number, name)
WHERE o.value[1] IS DISTINCT FROM n.value[1]
