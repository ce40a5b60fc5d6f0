-- uses: price_observations
WITH closes AS (
    SELECT province, market, product, CAST(quoted_at AS DATE) AS quote_date,
           last(price ORDER BY quoted_at, quote_id) AS price
    FROM price_observations
    GROUP BY ALL
), steps AS (
    SELECT product, price, lag(price) OVER listing AS earlier, quote_date - lag(quote_date) OVER listing AS days
    FROM closes
    WINDOW listing AS (PARTITION BY province, market, product ORDER BY quote_date)
)
SELECT product, count(*) AS step_count, count(*) FILTER (price <> earlier) AS change_count,
       sqrt(sum(ln(price / earlier) ** 2) / sum(days)) AS volatility
FROM steps
WHERE earlier IS NOT NULL
GROUP BY product
