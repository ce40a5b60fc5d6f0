WITH spellings AS (
    SELECT field, spelling, count(*) AS quote_count
    FROM (UNPIVOT (SELECT product, market, province FROM price_quotes) ON * INTO NAME field VALUE spelling)
    GROUP BY ALL
), alphabet AS (
    SELECT string_agg(chr(code + 65248) || chr(code), '' ORDER BY code) AS typed,
           string_agg(repeat(lower(chr(code)), 2), '' ORDER BY code) AS plain
    FROM (SELECT CAST(range AS INTEGER) AS code FROM range(33, 127))
), narrowed AS (
    SELECT *,
           regexp_replace(translate(spelling, (SELECT typed FROM alphabet), (SELECT plain FROM alphabet)),
                          '[\t-\r \x{a0}\x{3000}]', '', 'g') AS squeezed
    FROM spellings
), forms AS (
    SELECT *, if(field = 'province', regexp_replace(squeezed, '省$', ''), squeezed) AS form FROM narrowed
)
SELECT field, spelling,
       first_value(spelling) OVER (PARTITION BY field, form ORDER BY quote_count DESC, spelling) AS preferred,
       quote_count
FROM forms
QUALIFY count(*) OVER (PARTITION BY field, form) > 1
