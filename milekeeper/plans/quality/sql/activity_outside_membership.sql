WITH gaps AS (
    SELECT *, datediff('month', activity_date, enrollment_date) AS early,
           datediff('month', cancellation_date, activity_date) AS late
    FROM loaded_activity JOIN loaded_members USING (loyalty_number)
)
SELECT loyalty_number, activity_date,
       if(early > 0, 'before_enrollment', 'after_cancellation') AS problem,
       if(early > 0, early, late)::INT AS months_outside, total_flights, points_redeemed
FROM gaps WHERE early > 0 OR late > 0
