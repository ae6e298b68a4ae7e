-- A quotient rounded half away from zero to two places, in integer arithmetic.
CAST(CAST(sign($1) * sign($2)
          * ((CAST(abs($1) * 100 AS HUGEINT) * 200 + CAST(abs($2) * 100 AS HUGEINT))
             // nullif(CAST(abs($2) * 100 AS HUGEINT) * 2, 0))
          AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2))
