-- uses: line_quotes
SELECT province, market, product, count(*) AS quote_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM line_quotes
GROUP BY ALL
