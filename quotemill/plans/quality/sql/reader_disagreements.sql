-- uses: split_lines
SELECT line_id,
       CASE WHEN len(tab_fields) <> 6 THEN 'space_only'
            WHEN len(tokens) <> 6 THEN 'tab_only'
            ELSE 'fields_differ' END AS verdict,
       line
FROM split_lines
WHERE 6 IN (len(tokens), len(tab_fields)) AND tokens <> tab_fields
