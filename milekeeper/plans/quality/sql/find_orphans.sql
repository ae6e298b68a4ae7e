-- uses: keyed_activity, clean_members
SELECT loyalty_number,
       if(loyalty_number IN (SELECT loyalty_number FROM member_records),
          'member_dropped', 'unknown_member') AS reason,
       count(*) AS row_count, min(activity_date) AS first_month, max(activity_date) AS last_month
FROM keyed_activity ANTI JOIN clean_members USING (loyalty_number)
GROUP BY loyalty_number
