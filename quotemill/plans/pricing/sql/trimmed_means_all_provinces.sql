-- Prices are whole billionths of a yuan here, so that rounding to cents is exact.
-- uses: unique_quotes
SELECT province, product, n AS quote_count,
       prices[1] AS min_price, prices[(n + 1) // 2] AS median_price, prices[n] AS max_price,
       if(n > 2, sign(kept) * ((2 * abs(kept) // ((n - 2) * 10000000) + 1) // 2) / 100, mean) AS avg_price
FROM (
    SELECT province, product, count(*) AS n, list(price ORDER BY price) AS prices,
           avg(price) AS mean, sum(nanos) - max(nanos) - min(nanos) AS kept
    FROM (SELECT *, CAST(round(price * 1e9) AS HUGEINT) AS nanos FROM unique_quotes WHERE isfinite(price))
    WHERE province IS NOT NULL AND product IS NOT NULL
    GROUP BY province, product
)
