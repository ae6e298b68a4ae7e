-- uses: member_records
SELECT row_id, loyalty_number, salary, clv FROM member_records
