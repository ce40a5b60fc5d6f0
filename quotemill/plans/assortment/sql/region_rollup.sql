-- uses: listed_quotes
SELECT CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS grain,
       province, city,
       count(DISTINCT (province, market)) AS market_count,
       count(DISTINCT product) AS product_count,
       count(DISTINCT (province, market, product)) AS listing_count,
       count(*) AS quote_count
FROM listed_quotes
GROUP BY ROLLUP (province, city)
