SELECT 'bs_geo_hierarchy' AS table_name, 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM geo_hierarchy
UNION ALL SELECT 'bs_market_definition', 'bronze', count(*) FROM market_definition
UNION ALL SELECT 'bs_prescriber_address', 'bronze', count(*) FROM prescriber_address
UNION ALL SELECT 'bs_prescriber', 'bronze', count(*) FROM prescriber
UNION ALL SELECT 'bs_product_master', 'bronze', count(*) FROM product_master
UNION ALL SELECT 'bs_sales', 'bronze', count(*) FROM rx_sales
UNION ALL SELECT 'bs_zip_to_terr', 'bronze', count(*) FROM zip_to_terr
