-- uses: split_lines
SELECT fields[1] AS product,
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(number AS DOUBLE))
            THEN TRY_CAST(number AS DOUBLE) END AS price,
       fields[3] AS extra, fields[4] AS market, fields[5] AS province, fields[6] AS city
FROM (
    SELECT DISTINCT line, tab_fields AS fields,
           regexp_replace(tab_fields[2], '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS number
    FROM split_lines
    WHERE len(tab_fields) = 6
)
