-- uses: member_records
SELECT row_id, enrollment_date, cancellation_date FROM member_records
