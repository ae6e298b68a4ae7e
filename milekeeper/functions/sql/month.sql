-- A year cell and a month cell as the first day of that month.
CASE WHEN $key($1) BETWEEN 1678 AND 2261 AND $key($2) BETWEEN 1 AND 12
     THEN make_date($key($1), $key($2), 1) END
