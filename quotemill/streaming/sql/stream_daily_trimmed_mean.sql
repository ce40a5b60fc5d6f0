-- Prices are whole billionths of a yuan here, so that rounding to cents is exact.
-- uses: unique_quotes
SELECT province, product, quote_date, n AS quote_count,
       if(n > 2, sign(kept) * ((2 * abs(kept) // ((n - 2) * 10000000) + 1) // 2) / 100, mean) AS avg_price
FROM (
    SELECT province, product, CAST(quoted_at AS DATE) AS quote_date,
           count(*) AS n, avg(price) AS mean, sum(nanos) - max(nanos) - min(nanos) AS kept
    FROM (SELECT *, CAST(round(price * 1e9) AS HUGEINT) AS nanos FROM unique_quotes WHERE isfinite(price))
    WHERE province IS NOT NULL AND product IS NOT NULL
      AND received_at BETWEEN quoted_at AND quoted_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
