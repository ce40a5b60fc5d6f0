-- uses: markets_per_province
SELECT province || '省市场数量有' || market_count || '个' AS line FROM markets_per_province
