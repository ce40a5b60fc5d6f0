-- uses: line_quotes, products_per_province
SELECT product
FROM line_quotes
WHERE province IN (SELECT province FROM products_per_province ORDER BY product_count DESC, province LIMIT 3)
GROUP BY product
HAVING count(DISTINCT province) = 3
