-- uses: merge_quote_changes, ingest_provinces
WITH spellings AS (
    SELECT field, spelling, count(*) AS quote_count
    FROM (UNPIVOT (SELECT product, market, province FROM merge_quote_changes) ON * INTO NAME field VALUE spelling)
    GROUP BY ALL
    UNION ALL
    SELECT 'list', province, 0 FROM ingest_provinces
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
    SELECT *, if(field IN ('province', 'list'), regexp_replace(squeezed, '省$', ''), squeezed) AS form FROM narrowed
), names AS (
    SELECT *, first_value(spelling) OVER (PARTITION BY field, form ORDER BY quote_count DESC, spelling) AS preferred
    FROM forms
), checked AS (
    SELECT quote_id, p.preferred AS product, price, extra, m.preferred AS market, v.preferred AS province, city, quoted_at,
           CASE WHEN quoted_at IS NULL OR '' IN (coalesce(p.form, ''), coalesce(m.form, ''), coalesce(v.form, ''))
                    THEN 'incomplete'
                WHEN NOT coalesce(isfinite(price) AND price > 0, false) THEN 'bad_price'
                WHEN v.form NOT IN (SELECT form FROM forms WHERE field = 'list') THEN 'unlisted_province'
                WHEN quote_id > min(quote_id) OVER (PARTITION BY p.preferred, m.preferred, v.preferred, price, quoted_at)
                    THEN 'duplicate'
           END AS fault,
           date_trunc('month', quoted_at) AS month_start
    FROM merge_quote_changes q
    LEFT JOIN names p ON p.field = 'product' AND p.spelling = q.product
    LEFT JOIN names m ON m.field = 'market' AND m.spelling = q.market
    LEFT JOIN names v ON v.field = 'province' AND v.spelling = q.province
), medians AS (
    SELECT product, month_start, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM checked
    WHERE fault IS NULL
    GROUP BY product, month_start
    HAVING count(*) >= 5
)
SELECT quote_id, product, price, extra, market, province, city, quoted_at,
       coalesce(fault, if(price >= 4 * median_price OR price <= median_price / 4, 'outlier', 'clean')) AS status
FROM checked LEFT JOIN medians USING (product, month_start)
