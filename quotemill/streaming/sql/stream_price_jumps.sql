-- uses: price_observations
WITH current_quotes AS (
    SELECT * FROM (SELECT DISTINCT * FROM price_observations)
    QUALIFY coalesce(quoted_at > max(quoted_at) OVER (
        PARTITION BY province, market, product ORDER BY received_at, quote_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), replacements AS (
    SELECT quote_id, province, market, product, quoted_at,
           lag(price) OVER (PARTITION BY province, market, product ORDER BY quoted_at) AS previous_price, price
    FROM current_quotes
)
SELECT *, if(price > previous_price, 'up', 'down') AS direction
FROM replacements
WHERE price >= 2 * previous_price OR price <= previous_price / 2
