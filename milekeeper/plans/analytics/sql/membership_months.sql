-- Every month from the first to the last enrollment or cancellation.
SELECT unnest(generate_series(date_trunc('month', min(least(enrollment_date, cancellation_date))),
                              max(greatest(enrollment_date, cancellation_date)),
                              INTERVAL 1 MONTH))::DATE AS month_start
FROM loaded_members
