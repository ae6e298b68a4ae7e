-- uses: member_records
SELECT row_id, loyalty_number, $usable(salary) AS salary, $usable(clv) AS clv FROM member_records
