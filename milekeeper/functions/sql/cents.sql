-- An amount rounded half to even to two places.
try_cast(round(CASE WHEN abs($1) % 0.02 = 0.005 THEN $1 - $1 % 0.01 ELSE $1 END, 2)
         AS DECIMAL(28,2))
