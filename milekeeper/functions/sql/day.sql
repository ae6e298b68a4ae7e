-- A cell as an ISO date within the supported years.
CASE WHEN regexp_full_match($strip($1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND left($strip($1), 4) BETWEEN '1678' AND '2261'
     THEN try_cast($strip($1) AS DATE) END
