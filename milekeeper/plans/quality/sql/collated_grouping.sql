SELECT name AS column_name, value AS spelling,
       min(value) OVER label AS standard_spelling,
       count(*) AS spelling_members,
       (sum(count(*)) OVER label)::BIGINT AS label_members
FROM (UNPIVOT loaded_members ON country, province, city, gender, education, marital_status,
                                loyalty_card, enrollment_type)
GROUP BY name, value
WINDOW label AS (PARTITION BY name, $fold(value))
