-- Every product of every market, once.
-- uses: listed_quotes
SELECT DISTINCT province, market, product FROM listed_quotes
