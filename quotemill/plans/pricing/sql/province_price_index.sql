-- uses: price_observations
WITH monthly AS (
    SELECT province, market, product, CAST(date_trunc('month', quoted_at) AS DATE) AS month_start,
           avg(price) AS price
    FROM price_observations
    GROUP BY ALL
), links AS (
    SELECT later.province, later.month_start, count(earlier.price) AS matched_count,
           geomean(later.price / earlier.price) AS link
    FROM monthly AS later
    LEFT JOIN monthly AS earlier
        ON later.province = earlier.province AND later.market = earlier.market
       AND later.product = earlier.product AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY province ORDER BY month_start) AS price_index
FROM links
