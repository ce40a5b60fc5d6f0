-- Every raw line with its fields under both ways of splitting.
SELECT *,
       string_split_regex(regexp_replace(line, '[\t-\r ]+$', ''), '[\t-\r ]+') AS tokens,
       string_split(rtrim(line, chr(9)), chr(9)) AS tab_fields
FROM quote_lines
