-- A label without case and accents.
lower(strip_accents($1))
