-- A cell as a 64-bit integer, if it is whole.
CASE WHEN try_cast($numeral($1) AS DECIMAL(38,10)) % 1 = 0
     THEN try_cast(try_cast($numeral($1) AS DECIMAL(38,10)) AS BIGINT) END
