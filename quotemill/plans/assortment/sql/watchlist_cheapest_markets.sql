-- uses: stream_latest_prices
WITH baskets AS (
    SELECT watch_id, province, market, sum(CAST(price AS DECIMAL(30, 9))) AS total
    FROM watchlists
    JOIN stream_latest_prices ON list_contains(provinces, province) AND list_contains(products, product)
    GROUP BY watch_id, province, market
    HAVING count(*) = any_value(len(list_distinct(products)))
)
SELECT watch_id,
       CAST(row_number() OVER (PARTITION BY watch_id ORDER BY total, province, market) AS INTEGER) AS place,
       province, market, CAST(total AS DOUBLE) AS basket_price
FROM baskets
QUALIFY place <= 3
