-- uses: line_quotes
SELECT DISTINCT province, city, market, product FROM line_quotes WHERE product = '樱桃'
