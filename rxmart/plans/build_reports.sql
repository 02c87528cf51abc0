SELECT 'g_market_share' AS table_name, 'gold' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM g_market_share
UNION ALL SELECT 'g_brand_sales_trend_qtr', 'gold', count(*) FROM g_brand_sales_trend_qtr
UNION ALL SELECT 'g_product_sales_by_specialty', 'gold', count(*) FROM g_product_sales_by_specialty
UNION ALL SELECT 'g_top_10_districts_by_sales', 'gold', count(*) FROM g_top_10_districts_by_sales
UNION ALL SELECT 'g_top5_physicians_by_city', 'gold', count(*) FROM g_top5_physicians_by_city
