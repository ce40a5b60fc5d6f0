-- uses: line_quotes
SELECT province, count(DISTINCT product) AS product_count FROM line_quotes GROUP BY province
