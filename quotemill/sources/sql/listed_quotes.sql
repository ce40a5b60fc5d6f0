-- The quotes that name a province, a market and a product.
SELECT * FROM price_quotes WHERE province IS NOT NULL AND market IS NOT NULL AND product IS NOT NULL
