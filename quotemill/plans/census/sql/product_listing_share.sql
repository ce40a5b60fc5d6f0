-- uses: line_quotes
SELECT count(*) AS total_count,
       count(*) FILTER (product = '蛤蜊') AS match_count,
       CAST(match_count / nullif(total_count, 0) AS FLOAT) AS proportion
FROM (SELECT DISTINCT market, product FROM line_quotes WHERE province = '山东')
