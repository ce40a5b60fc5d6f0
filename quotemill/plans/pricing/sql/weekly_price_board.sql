-- uses: price_observations
WITH boards AS (
    SELECT unnest(generate_series(date_trunc('week', min(quoted_at)), max(quoted_at), INTERVAL 7 DAYS)) AS taken_at
    FROM price_observations
), standing AS (
    SELECT product, taken_at, last(price ORDER BY quoted_at, quote_id) AS price
    FROM price_observations JOIN boards ON quoted_at <= taken_at AND quoted_at > taken_at - INTERVAL 28 DAYS
    GROUP BY province, market, product, taken_at
)
SELECT product, CAST(taken_at AS DATE) AS board_date, count(*) AS market_count,
       min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
FROM standing
GROUP BY product, taken_at
