-- A cell as an exact decimal.
try_cast($numeral($1) AS DECIMAL(28,10))
