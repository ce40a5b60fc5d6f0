-- uses: line_quotes
SELECT province, count(DISTINCT market) AS market_count, count(DISTINCT product) AS product_count,
       count(*) AS quote_count
FROM line_quotes
GROUP BY province
