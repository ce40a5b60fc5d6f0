-- uses: listed_quotes
SELECT product, min(province) AS province, count(DISTINCT market) AS market_count, count(*) AS quote_count
FROM listed_quotes
GROUP BY product
HAVING count(DISTINCT listed_quotes.province) = 1
