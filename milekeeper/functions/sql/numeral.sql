-- A stripped cell that is written as a number, or null.
nullif(regexp_extract($strip($1), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'), '')
