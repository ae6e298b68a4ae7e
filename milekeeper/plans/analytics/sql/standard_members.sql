-- The members with their status, and with labels in standard spelling.
SELECT * REPLACE (
           min(province) OVER (PARTITION BY $fold(province)) AS province,
           min(gender) OVER (PARTITION BY $fold(gender)) AS gender,
           min(loyalty_card) OVER (PARTITION BY $fold(loyalty_card)) AS loyalty_card,
           min(enrollment_type) OVER (PARTITION BY $fold(enrollment_type)) AS enrollment_type),
       if(cancellation_date IS NULL, 'Active', 'Churned') AS member_status
FROM loaded_members
