SELECT loyalty_number,
       nullif(COLUMNS(['country', 'province', 'city', 'postal_code', 'gender', 'education']), '\N'),
       salary,
       nullif(COLUMNS(['marital_status', 'loyalty_card']), '\N'),
       clv,
       nullif(enrollment_type, '\N') AS enrollment_type,
       enrollment_date,
       cancellation_date
FROM loaded_members
