-- uses: line_quotes, unique_quotes
WITH sides AS (
    SELECT 'file' AS side, province, market, product, price FROM line_quotes
    UNION ALL
    SELECT 'feed', province, market, product, price FROM unique_quotes
    WHERE province IS NOT NULL AND market IS NOT NULL AND product IS NOT NULL
), listed AS (
    SELECT side, province, market, product, count(*) AS quote_count,
           list(price ORDER BY price) FILTER (isfinite(price) AND price > 0) AS prices
    FROM sides
    GROUP BY ALL
), priced AS (
    SELECT *, prices[(len(prices) + 1) // 2] AS price FROM listed
)
SELECT province, market, product,
       CASE WHEN file.side IS NULL THEN 'feed_only' WHEN feed.side IS NULL THEN 'files_only' ELSE 'both' END AS found_in,
       coalesce(file.quote_count, 0) AS file_quote_count, coalesce(feed.quote_count, 0) AS feed_quote_count,
       file.price AS file_price, feed.price AS feed_price, feed.price / file.price AS price_ratio
FROM (FROM priced WHERE side = 'file') file
FULL JOIN (FROM priced WHERE side = 'feed') feed USING (province, market, product)
