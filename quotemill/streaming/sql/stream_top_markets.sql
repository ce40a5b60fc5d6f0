-- uses: listings
SELECT province,
       CAST(row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, market) AS INTEGER) AS place,
       market, count(*) AS product_count
FROM listings
GROUP BY province, market
QUALIFY place <= 3
