-- uses: dedupe_keep_first
SELECT * EXCLUDE (row_id) REPLACE (
           $cents($usable(salary)) AS salary,
           $cents($usable(clv)) AS clv,
           if(cancellation_date < enrollment_date, NULL, cancellation_date) AS cancellation_date),
       row_id
FROM dedupe_keep_first
