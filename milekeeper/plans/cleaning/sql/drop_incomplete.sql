-- uses: member_records
SELECT * FROM member_records
WHERE COLUMNS(* EXCLUDE (salary, clv, cancellation_date)) IS NOT NULL
