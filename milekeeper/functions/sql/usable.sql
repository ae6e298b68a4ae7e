-- An amount, or null if it is negative.
CASE WHEN $1 >= 0 THEN $1 END
