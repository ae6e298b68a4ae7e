-- uses: member_records
WITH sent AS (
    SELECT row_id, education, loyalty_card, CAST($usable(salary) AS DECIMAL(33,15)) AS given
    FROM member_records
), first_tier AS (
    SELECT *, coalesce(given, if(education IS NULL, NULL,
                                 median(given) OVER (PARTITION BY education))) AS by_education
    FROM sent
), second_tier AS (
    SELECT *, coalesce(by_education, if(loyalty_card IS NULL, NULL,
                       median(by_education) OVER (PARTITION BY loyalty_card))) AS by_card
    FROM first_tier
), third_tier AS (
    SELECT *, coalesce(by_card, median(by_card) OVER ()) AS filled FROM second_tier
)
SELECT row_id, $cents(filled) AS salary,
       CASE WHEN given IS NOT NULL THEN 'given'
            WHEN by_education IS NOT NULL THEN 'education'
            WHEN by_card IS NOT NULL THEN 'loyalty_card'
            WHEN filled IS NOT NULL THEN 'overall'
            ELSE 'none' END AS salary_source
FROM third_tier
