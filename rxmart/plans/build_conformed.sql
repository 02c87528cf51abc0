SELECT 'sl_geo_hierarchy' AS table_name, 'silver' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM sl_geo_hierarchy
UNION ALL SELECT 'sl_geo_hierarchy_resolved', 'silver', count(*) FROM sl_geo_hierarchy_resolved
UNION ALL SELECT 'sl_market_definition', 'silver', count(*) FROM sl_market_definition
UNION ALL SELECT 'sl_prescriber', 'silver', count(*) FROM sl_prescriber
UNION ALL SELECT 'sl_prescriber_address', 'silver', count(*) FROM sl_prescriber_address
UNION ALL SELECT 'sl_zip_to_terr', 'silver', count(*) FROM sl_zip_to_terr
UNION ALL SELECT 'sl_product_master', 'silver', count(*) FROM sl_product_master
UNION ALL SELECT 'sl_sales', 'silver', count(*) FROM sl_sales
