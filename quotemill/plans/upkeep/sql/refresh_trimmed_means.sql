-- Prices are whole billionths of a yuan here, so that rounding and comparing are exact.
-- uses: unique_quotes, merge_quote_changes
WITH states AS (
    SELECT 'old' AS state, province, product, price FROM unique_quotes
    UNION ALL
    SELECT 'new', province, product, price FROM merge_quote_changes
), means AS (
    SELECT state, province, product, count(*) AS n, sum(nanos) - max(nanos) - min(nanos) AS kept,
           if(n > 2, sign(kept) * ((2 * abs(kept) // ((n - 2) * 10000000) + 1) // 2) / 100,
              sum(nanos) / (n * 1e9)) AS mean
    FROM (SELECT *, CAST(round(price * 1e9) AS HUGEINT) AS nanos FROM states WHERE isfinite(price))
    WHERE province IS NOT NULL AND product IS NOT NULL
    GROUP BY state, province, product
)
SELECT province, product,
       max(mean) FILTER (state = 'old') AS old_price,
       max(mean) FILTER (state = 'new') AS new_price
FROM means
GROUP BY province, product
HAVING old_price IS DISTINCT FROM new_price
