-- uses: keyed_activity, drop_incomplete
SELECT row_id, loyalty_number, activity_date,
       if(loyalty_number IN (SELECT loyalty_number FROM drop_incomplete),
          'released', 'pending') AS status
FROM keyed_activity
