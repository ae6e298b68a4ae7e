SELECT row_id,
       $key(loyalty_number) AS loyalty_number,
       $text(country) AS country,
       $text(province) AS province,
       $text(city) AS city,
       $text(postal_code) AS postal_code,
       $text(gender) AS gender,
       $text(education) AS education,
       $number(salary) AS salary,
       $text(marital_status) AS marital_status,
       $text(loyalty_card) AS loyalty_card,
       $number(clv) AS clv,
       $text(enrollment_type) AS enrollment_type,
       $month(enrollment_year, enrollment_month) AS enrollment_date,
       $month(cancellation_year, cancellation_month) AS cancellation_date
FROM raw_members
