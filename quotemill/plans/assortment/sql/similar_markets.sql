-- uses: listings
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY province, market) AS size FROM listings QUALIFY size >= 10
)
SELECT a.province AS province_a, a.market AS market_a, b.province AS province_b, b.market AS market_b,
       count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.product = b.product AND (a.province, a.market) < (b.province, b.market)
GROUP BY a.province, a.market, a.size, b.province, b.market, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
