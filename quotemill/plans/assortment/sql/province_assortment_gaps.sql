-- uses: ingest_provinces
WITH ranges AS (
    SELECT DISTINCT province, product
    FROM price_quotes SEMI JOIN ingest_provinces USING (province)
    WHERE product IS NOT NULL
), widespread AS (
    SELECT product, list(province) AS sellers
    FROM ranges
    GROUP BY product
    HAVING 2 * count(*) > (SELECT count(DISTINCT province) FROM ranges)
)
SELECT province, product, len(sellers) AS province_count
FROM (SELECT DISTINCT province FROM ranges) JOIN widespread ON NOT list_contains(sellers, province)
