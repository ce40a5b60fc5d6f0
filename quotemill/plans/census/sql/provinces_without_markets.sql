-- uses: line_quotes, ingest_provinces
SELECT province FROM ingest_provinces ANTI JOIN line_quotes USING (province)
