-- uses: listings
SELECT province, product, count(*) AS market_count,
       count(*) / markets AS market_share, count(*) / pairs AS listing_share
FROM listings
JOIN (SELECT province, count(DISTINCT market) AS markets, count(*) AS pairs FROM listings GROUP BY province)
    USING (province)
GROUP BY province, product, markets, pairs
