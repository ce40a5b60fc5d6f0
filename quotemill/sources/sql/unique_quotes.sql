-- The quotes without redeliveries.
SELECT DISTINCT * FROM price_quotes
