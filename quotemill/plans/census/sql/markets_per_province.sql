-- uses: line_quotes
SELECT province, count(DISTINCT market) AS market_count FROM line_quotes GROUP BY province
