-- The lower median price of each product in each province and month.
SELECT province, product, CAST(date_trunc('month', quoted_at) AS DATE) AS month_start,
       list(price ORDER BY price)[(count(*) + 1) // 2] AS price
FROM price_quotes
WHERE province IS NOT NULL AND product IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY 1, 2, 3
