-- uses: clean_members
WITH incoming AS (
    SELECT * REPLACE (salary::DECIMAL(12,2) AS salary, clv::DECIMAL(12,2) AS clv)
    FROM clean_members
    WHERE salary < 10000000000 AND clv < 10000000000
      AND greatest(length(country), length(province), length(city)) <= 100
      AND greatest(length(education), length(enrollment_type)) <= 50
      AND greatest(length(marital_status), length(loyalty_card)) <= 30
      AND greatest(length(postal_code), length(gender)) <= 20
)
SELECT *, 'kept' AS merge_action FROM loaded_members ANTI JOIN incoming USING (loyalty_number)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN loaded_members USING (loyalty_number)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM loaded_members)
UNION ALL
SELECT *, 'updated'
FROM (FROM incoming EXCEPT FROM loaded_members) SEMI JOIN loaded_members USING (loyalty_number)
