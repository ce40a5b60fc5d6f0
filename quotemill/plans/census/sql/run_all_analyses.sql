-- uses: markets_per_province, provinces_without_markets, top_markets_per_province, count_markets_selling
-- uses: products_per_province, markets_selling, product_listing_share, mean_price_by_product
-- uses: common_products_of_top_provinces, top_provinces_by_variety, top_priced_quotes
SELECT analysis, province, city, market, product, market_count, product_count,
       total_count, match_count, proportion, avg_price, price
FROM (
    SELECT 'markets_per_province' AS analysis, * FROM markets_per_province
    UNION ALL BY NAME SELECT 'provinces_without_markets' AS analysis, * FROM provinces_without_markets
    UNION ALL BY NAME SELECT 'top_markets_per_province' AS analysis, * FROM top_markets_per_province
    UNION ALL BY NAME SELECT 'count_markets_selling' AS analysis, * FROM count_markets_selling
    UNION ALL BY NAME SELECT 'products_per_province' AS analysis, * FROM products_per_province
    UNION ALL BY NAME SELECT 'markets_selling' AS analysis, * FROM markets_selling
    UNION ALL BY NAME SELECT 'product_listing_share' AS analysis, * FROM product_listing_share
    UNION ALL BY NAME SELECT 'mean_price_by_product' AS analysis, * FROM mean_price_by_product
    UNION ALL BY NAME SELECT 'common_products_of_top_provinces' AS analysis, * FROM common_products_of_top_provinces
    UNION ALL BY NAME SELECT 'top_provinces_by_variety' AS analysis, * FROM top_provinces_by_variety
    UNION ALL BY NAME SELECT 'top_priced_quotes' AS analysis, * FROM top_priced_quotes
)
