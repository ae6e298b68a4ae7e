-- An amount rounded half to even to a whole number.
try_cast(CASE WHEN abs($1) % 2 = 0.5 THEN trunc($1) ELSE round($1) END AS BIGINT)
