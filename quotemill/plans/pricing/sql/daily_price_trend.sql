-- uses: unique_quotes
WITH days AS (
    SELECT product, CAST(quoted_at AS DATE) AS quote_date, count(*) AS quote_count,
           if(count(*) > 2, list_avg(list(price ORDER BY price)[2:-2]), avg(price)) AS day_price
    FROM unique_quotes
    WHERE product IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY 1, 2
)
SELECT today.*, avg(recent.day_price) AS week_price,
       today.day_price / max(recent.day_price) FILTER (recent.quote_date = today.quote_date - 1) AS day_ratio
FROM days AS today
JOIN days AS recent
    ON recent.product = today.product AND recent.quote_date BETWEEN today.quote_date - 6 AND today.quote_date
GROUP BY today.product, today.quote_date, today.quote_count, today.day_price
