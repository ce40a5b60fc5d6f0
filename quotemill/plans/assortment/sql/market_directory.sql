-- uses: listings
SELECT province, market, count(*) AS product_count,
       rank() OVER (PARTITION BY province ORDER BY count(*) DESC) AS province_rank,
       rank() OVER (ORDER BY count(*) DESC) AS national_rank,
       list(product ORDER BY product) AS products
FROM listings
GROUP BY province, market
