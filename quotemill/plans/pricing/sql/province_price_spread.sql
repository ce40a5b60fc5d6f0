-- uses: monthly_medians
SELECT product, month_start, count(*) AS province_count,
       first(province ORDER BY price, province) AS low_province, min(price) AS low_price,
       first(province ORDER BY price DESC, province) AS high_province, max(price) AS high_price,
       high_price / low_price AS spread
FROM monthly_medians
GROUP BY product, month_start
HAVING count(*) > 1
