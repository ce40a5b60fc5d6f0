-- uses: line_quotes
SELECT province, market, count(DISTINCT product) AS product_count
FROM line_quotes
GROUP BY province, market
QUALIFY row_number() OVER (PARTITION BY province ORDER BY product_count DESC, market) <= 3
