-- uses: clean_members
SELECT *,
       CASE WHEN salary IS NULL OR clv IS NULL
              OR '\N' IN (country, province, city, postal_code, gender, education, marital_status,
                          loyalty_card, enrollment_type)
            THEN 'null_value'
            WHEN greatest(salary, clv) >= 10000000000
              OR greatest(length(country), length(province), length(city)) > 100
              OR greatest(length(education), length(enrollment_type)) > 50
              OR greatest(length(marital_status), length(loyalty_card)) > 30
              OR greatest(length(postal_code), length(gender)) > 20
            THEN 'out_of_bounds'
            ELSE 'loaded' END AS outcome
FROM clean_members
