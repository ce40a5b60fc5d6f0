-- uses: listings
WITH RECURSIVE markets AS (
    SELECT count(DISTINCT (province, market)) AS total FROM listings
), single_products AS (
    SELECT product, list(market_id) AS sellers
    FROM (SELECT product, dense_rank() OVER (ORDER BY province, market) AS market_id FROM listings)
    GROUP BY product
    HAVING 20 * count(*) >= (SELECT total FROM markets)
), product_sets AS (
    SELECT [product] AS products, sellers FROM single_products
    UNION ALL
    SELECT list_append(products, product), list_intersect(smaller.sellers, added.sellers)
    FROM product_sets AS smaller JOIN single_products AS added ON product > products[-1]
    WHERE len(products) < 4
      AND 20 * len(list_intersect(smaller.sellers, added.sellers)) >= (SELECT total FROM markets)
)
SELECT products, CAST(len(products) AS INTEGER) AS set_size, len(sellers) AS market_count
FROM product_sets
WHERE len(products) > 1
