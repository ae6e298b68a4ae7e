SELECT row_id,
       $text(loyalty_number) AS loyalty_number,
       $text(country) AS country,
       $text(province) AS province,
       $text(city) AS city,
       $text(postal_code) AS postal_code,
       $text(gender) AS gender,
       $text(education) AS education,
       $text(salary) AS salary,
       $text(marital_status) AS marital_status,
       $text(loyalty_card) AS loyalty_card,
       $text(clv) AS clv,
       $text(enrollment_type) AS enrollment_type,
       $text(enrollment_year) AS enrollment_year,
       $text(enrollment_month) AS enrollment_month,
       $text(cancellation_year) AS cancellation_year,
       $text(cancellation_month) AS cancellation_month
FROM raw_members
