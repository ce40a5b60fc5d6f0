-- uses: monthly_medians
WITH moves AS (
    SELECT later.*, earlier.price AS previous_price, later.price / earlier.price AS ratio,
           if(ratio > 1, 'up', 'down') AS direction
    FROM monthly_medians AS later
    JOIN monthly_medians AS earlier
        ON later.province = earlier.province AND later.product = earlier.product
       AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
)
SELECT province, month_start, direction,
       CAST(row_number() OVER (PARTITION BY province, month_start, direction
                               ORDER BY if(ratio > 1, -ratio, ratio), product) AS INTEGER) AS place,
       product, previous_price, price, ratio
FROM moves
WHERE ratio <> 1
QUALIFY place <= 5
