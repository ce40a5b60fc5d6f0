-- uses: unique_quotes
WITH priced AS (
    SELECT *, date_trunc('month', quoted_at) AS month_start FROM unique_quotes WHERE isfinite(price) AND price > 0
), medians AS (
    SELECT product, month_start, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product, month_start
    HAVING count(*) >= 5
)
SELECT quote_id, province, market, product, price, median_price,
       if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product, month_start)
WHERE price >= 4 * median_price OR price <= median_price / 4
