-- uses: line_quotes
SELECT count(DISTINCT market) AS total_count,
       count(DISTINCT market) FILTER (product = '蛤蜊') AS match_count,
       CAST(match_count / nullif(total_count, 0) AS FLOAT) AS proportion
FROM line_quotes
WHERE province = '山东'
