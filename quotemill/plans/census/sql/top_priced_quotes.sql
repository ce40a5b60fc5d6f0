-- uses: line_quotes
SELECT DISTINCT province, product, price
FROM line_quotes
WHERE province IN ('黑龙江', '吉林', '辽宁') AND price IS NOT NULL
ORDER BY price DESC, province, product
LIMIT 10
