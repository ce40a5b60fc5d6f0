SELECT regexp_extract(line, '^[^\t-\r ]*') AS province FROM province_lines
