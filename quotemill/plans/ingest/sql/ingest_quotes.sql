-- uses: line_quotes
SELECT product, price, extra, market, province, city FROM line_quotes
