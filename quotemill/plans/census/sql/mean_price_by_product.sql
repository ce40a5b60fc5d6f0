-- Prices are whole billionths of a yuan here, so that rounding to cents is exact.
-- uses: line_quotes
SELECT product, sign(kept) * ((2 * abs(kept) // (n * 10000000) + 1) // 2) / 100 AS avg_price
FROM (
    SELECT product, count(*) AS n, sum(nanos) - if(n > 2, max(nanos) + min(nanos), 0) AS kept
    FROM (SELECT *, CAST(round(price * 1e9) AS HUGEINT) AS nanos FROM line_quotes WHERE province = '山西')
    WHERE nanos IS NOT NULL
    GROUP BY product
)
