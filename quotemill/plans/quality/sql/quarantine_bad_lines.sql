-- uses: split_lines, line_quotes
SELECT line_id, file_name,
       CASE WHEN token_count = 0 THEN 'blank'
            WHEN token_count < 6 THEN 'too_few'
            WHEN token_count > 6 THEN 'too_many'
            ELSE 'bad_price' END AS reason,
       token_count, line
FROM (SELECT *, CAST(if(tokens = [''], 0, len(tokens)) AS INTEGER) AS token_count FROM split_lines)
WHERE line_id NOT IN (SELECT line_id FROM line_quotes WHERE price IS NOT NULL)
