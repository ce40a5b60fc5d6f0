SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_file,
       len(content) AS line_count
FROM (
    SELECT file_name, min(landed_at) AS landed_at, list(line ORDER BY line) AS content
    FROM quote_lines
    GROUP BY file_name
)
QUALIFY file_name <> original_file
