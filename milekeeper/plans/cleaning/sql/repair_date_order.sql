-- uses: member_records
SELECT row_id, enrollment_date,
       if(cancellation_date < enrollment_date, NULL, cancellation_date) AS cancellation_date
FROM member_records
