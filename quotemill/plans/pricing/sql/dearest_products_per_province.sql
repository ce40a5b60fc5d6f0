-- uses: listed_quotes
SELECT province,
       CAST(row_number() OVER (PARTITION BY province ORDER BY max(price) DESC, product) AS INTEGER) AS place,
       product, max(price) AS max_price, first(market ORDER BY price DESC, market) AS market
FROM listed_quotes
WHERE isfinite(price)
GROUP BY province, product
QUALIFY place <= 10
