-- uses: price_observations
WITH monthly AS (
    SELECT province, market, product, CAST(month(quoted_at) AS INTEGER) AS month_of_year, geomean(price) AS price
    FROM price_observations
    GROUP BY ALL
), levels AS (
    SELECT province, market, product, geomean(price) AS level FROM monthly GROUP BY ALL HAVING count(*) >= 6
)
SELECT product, month_of_year, count(*) AS market_count, geomean(price / level) AS price_factor
FROM monthly JOIN levels USING (province, market, product)
GROUP BY product, month_of_year
