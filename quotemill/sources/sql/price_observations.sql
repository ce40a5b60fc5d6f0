-- The quotes that say what a listing cost at a known time.
-- uses: listed_quotes
SELECT * FROM listed_quotes WHERE quoted_at IS NOT NULL AND isfinite(price) AND price > 0
