SELECT old_number, new_number FROM key_changes
WHERE old_number <> new_number
QUALIFY row_number() OVER (PARTITION BY old_number ORDER BY change_id DESC) = 1
