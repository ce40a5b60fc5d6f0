-- uses: listed_quotes
WITH ranges AS (
    SELECT province, market, CAST(date_trunc('month', quoted_at) AS DATE) AS month_start,
           list(DISTINCT product) AS products
    FROM listed_quotes
    WHERE quoted_at IS NOT NULL
    GROUP BY ALL
)
SELECT later.province, later.market, later.month_start,
       len(later.products) - len(list_intersect(later.products, earlier.products)) AS added_count,
       len(later.products) - added_count AS kept_count,
       len(earlier.products) - kept_count AS dropped_count
FROM ranges AS later
JOIN ranges AS earlier
    ON later.province = earlier.province AND later.market = earlier.market
   AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
