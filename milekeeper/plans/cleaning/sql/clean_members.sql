-- uses: repaired_members, impute_median_cascade
SELECT m.* EXCLUDE (row_id) REPLACE (i.salary AS salary)
FROM repaired_members m JOIN impute_median_cascade i ON i.row_id = m.row_id
