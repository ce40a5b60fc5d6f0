-- uses: listings
WITH hits AS (
    SELECT watch_id, count(*) = any_value(len(list_distinct(products))) AS has_all
    FROM watchlists JOIN listings ON list_contains(provinces, province) AND list_contains(products, product)
    GROUP BY watch_id, province, market
)
SELECT watch_id, count(has_all) AS any_count, count(*) FILTER (has_all) AS all_count
FROM watchlists LEFT JOIN hits USING (watch_id)
GROUP BY watch_id
