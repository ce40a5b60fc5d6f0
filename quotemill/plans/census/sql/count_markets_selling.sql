-- uses: line_quotes
SELECT province, count(DISTINCT market) AS market_count
FROM line_quotes
WHERE product = '土豆' AND province IN ('山东', '山西')
GROUP BY province
