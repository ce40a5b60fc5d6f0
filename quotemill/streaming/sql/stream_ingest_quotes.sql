-- uses: line_quotes
SELECT line_id, product, price, extra, market, province, city FROM line_quotes
