SELECT province, market, count(*) AS city_count, first(city ORDER BY n DESC, city) AS main_city,
       CAST(sum(n) - max(n) AS BIGINT) AS stray_count
FROM (
    SELECT province, market, city, count(*) AS n
    FROM price_quotes
    WHERE province IS NOT NULL AND market IS NOT NULL AND city <> ''
    GROUP BY ALL
)
GROUP BY province, market
HAVING count(*) > 1
