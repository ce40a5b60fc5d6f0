-- uses: line_quotes
SELECT product, max(price) AS max_price
FROM line_quotes
WHERE province IN ('黑龙江', '吉林', '辽宁') AND price IS NOT NULL
GROUP BY product
ORDER BY max_price DESC, product
LIMIT 10
