-- Prices are whole billionths of a yuan here, so that rounding to cents is exact.
-- uses: unique_quotes
SELECT province, product,
       province || '省的 ' || product || ' 产品的价格均值是 ' || CAST(cents * 0.01 AS VARCHAR) || ' 元' AS line
FROM (
    SELECT province, product, count(*) AS n,
           sum(nanos) - if(n > 2, max(nanos) + min(nanos), 0) AS kept,
           CAST(sign(kept) * ((2 * abs(kept) // (if(n > 2, n - 2, n) * 10000000) + 1) // 2) AS BIGINT) AS cents
    FROM (SELECT *, CAST(round(price * 1e9) AS HUGEINT) AS nanos FROM unique_quotes WHERE isfinite(price))
    WHERE province IS NOT NULL AND product IS NOT NULL
    GROUP BY province, product
)
