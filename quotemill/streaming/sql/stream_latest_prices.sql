-- uses: price_observations
SELECT province, market, product, quote_id, price, quoted_at
FROM price_observations
QUALIFY row_number() OVER (PARTITION BY province, market, product ORDER BY quoted_at DESC, quote_id DESC) = 1
