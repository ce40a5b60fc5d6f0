-- uses: products_per_province
SELECT province FROM products_per_province ORDER BY product_count DESC, province LIMIT 5
