-- uses: line_quotes
SELECT lines.file_name,
       count(*) AS line_count,
       count(quotes.line_id) AS quote_count,
       line_count - quote_count AS rejected_count,
       quote_count - count(quotes.price) AS bad_price_count,
       count(*) FILTER (appearance > 1) AS repeat_count
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY line_id) AS appearance FROM quote_lines) AS lines
LEFT JOIN line_quotes AS quotes ON quotes.line_id = lines.line_id
GROUP BY lines.file_name
