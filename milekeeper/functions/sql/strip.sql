-- The text without Unicode white space at either end.
regexp_replace($1, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
