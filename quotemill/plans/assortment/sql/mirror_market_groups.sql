-- uses: price_observations
WITH RECURSIVE claims AS (
    SELECT DISTINCT [province, market] AS member, product, price, quoted_at FROM price_observations
), links AS (
    SELECT a.member, b.member AS partner
    FROM claims AS a JOIN claims AS b USING (product, price, quoted_at)
    WHERE a.member <> b.member
    GROUP BY ALL
    HAVING count(DISTINCT product) >= 5
), reachable AS (
    SELECT member, partner FROM links
    UNION
    SELECT reachable.member, links.partner FROM reachable JOIN links ON links.member = reachable.partner
)
SELECT member[1] AS province, member[2] AS market,
       min(partner)[1] AS group_province, min(partner)[2] AS group_market, count(*) AS group_size
FROM reachable
GROUP BY member
