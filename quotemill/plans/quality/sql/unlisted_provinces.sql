-- uses: line_quotes, ingest_provinces
SELECT province, count(*) AS quote_count, count(DISTINCT market) AS market_count, min(line_id) AS first_line_id
FROM line_quotes ANTI JOIN ingest_provinces USING (province)
GROUP BY province
