WITH ranges AS (
    SELECT province, list(DISTINCT product) AS products
    FROM price_quotes
    WHERE province IS NOT NULL AND product IS NOT NULL
    GROUP BY province
)
SELECT a.province AS province_a, b.province AS province_b,
       len(list_intersect(a.products, b.products)) AS shared_count,
       len(a.products) - shared_count AS only_a,
       len(b.products) - shared_count AS only_b,
       shared_count / (shared_count + only_a + only_b) AS overlap
FROM ranges AS a JOIN ranges AS b ON a.province < b.province
