-- Prices are whole billionths of a yuan here, so that rounding to cents is exact.
-- uses: ingest_quotes_tab
SELECT province, product,
       if(n > 2, sign(kept) * ((2 * abs(kept) // ((n - 2) * 10000000) + 1) // 2) / 100, mean) AS avg_price
FROM (
    SELECT province, product, count(*) AS n, avg(price) AS mean, sum(nanos) - max(nanos) - min(nanos) AS kept
    FROM (SELECT *, CAST(round(price * 1e9) AS HUGEINT) AS nanos FROM ingest_quotes_tab WHERE province = '山西')
    WHERE nanos IS NOT NULL
    GROUP BY province, product
)
