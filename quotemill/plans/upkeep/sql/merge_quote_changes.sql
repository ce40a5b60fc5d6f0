-- uses: unique_quotes
WITH winners AS (
    SELECT * FROM quote_changes
    WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT quote_id, product, price, extra, market, province, city, quoted_at
FROM unique_quotes ANTI JOIN winners USING (quote_id)
UNION ALL
SELECT quote_id, product, price, extra, market, province, city, quoted_at FROM winners WHERE kind = 'upsert'
