-- The lines of six white-space-separated tokens, as quotes.
-- uses: split_lines
SELECT line_id, file_name, landed_at, tokens[1] AS product,
       CASE WHEN regexp_full_match(tokens[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(tokens[2] AS DOUBLE))
            THEN TRY_CAST(tokens[2] AS DOUBLE) END AS price,
       tokens[3] AS extra, tokens[4] AS market, tokens[5] AS province, tokens[6] AS city
FROM split_lines
WHERE len(tokens) = 6
