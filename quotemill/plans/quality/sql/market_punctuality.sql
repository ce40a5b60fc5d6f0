SELECT province, market,
       count(DISTINCT quote_id) AS quote_count,
       count(DISTINCT quote_id) FILTER (delay IS NULL) AS undated_count,
       count(DISTINCT quote_id) FILTER (delay < 0) AS early_count,
       count(DISTINCT quote_id) FILTER (delay BETWEEN 0 AND 72) AS on_time_count,
       count(DISTINCT quote_id) FILTER (delay > 72) AS late_count,
       max(delay) AS max_delay_hours,
       count(*) - quote_count AS redelivery_count
FROM (SELECT *, date_diff('microsecond', quoted_at, received_at) / 3.6e9 AS delay FROM price_quotes)
WHERE province IS NOT NULL AND market IS NOT NULL
GROUP BY province, market
