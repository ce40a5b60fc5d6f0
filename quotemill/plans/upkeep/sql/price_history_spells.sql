-- uses: price_observations
WITH points AS (
    SELECT province, market, product, quoted_at, arg_max(price, quote_id) AS price
    FROM price_observations
    GROUP BY ALL
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY province, market, product ORDER BY quoted_at)
           - row_number() OVER (PARTITION BY province, market, product, price ORDER BY quoted_at) AS island
    FROM points
)
SELECT province, market, product, min(quoted_at) AS valid_from,
       lead(min(quoted_at)) OVER (PARTITION BY province, market, product ORDER BY min(quoted_at)) AS valid_to,
       price, count(*) AS quote_count
FROM islands
GROUP BY province, market, product, price, island
