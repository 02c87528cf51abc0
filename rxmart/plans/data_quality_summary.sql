-- Rows read, rejected, removed as duplicates and kept, per conformed table.
SELECT 'sl_geo_hierarchy' AS table_name, (SELECT count(*) FROM geo_hierarchy) AS input_rows,
       (SELECT count(*) FROM geo_hierarchy) - (SELECT count(*) FROM sl_geo_hierarchy) AS rejected_rows,
       0 AS duplicate_rows, (SELECT count(*) FROM sl_geo_hierarchy) AS output_rows
UNION ALL
SELECT 'sl_market_definition', (SELECT count(*) FROM market_definition),
       (SELECT count(*) FROM market_definition WHERE MKT_CD IS NULL OR MKT_NM IS NULL),
       (SELECT count(*) FROM market_definition WHERE MKT_CD IS NOT NULL AND MKT_NM IS NOT NULL) - (SELECT count(*) FROM sl_market_definition),
       (SELECT count(*) FROM sl_market_definition)
UNION ALL
SELECT 'sl_prescriber', (SELECT count(*) FROM prescriber),
       (SELECT count(*) FROM prescriber WHERE prescriber_id IS NULL),
       (SELECT count(*) FROM prescriber WHERE prescriber_id IS NOT NULL) - (SELECT count(*) FROM sl_prescriber),
       (SELECT count(*) FROM sl_prescriber)
UNION ALL
SELECT 'sl_prescriber_address', (SELECT count(*) FROM prescriber_address),
       (SELECT count(*) FROM prescriber_address WHERE person_code IS NULL OR zip_code IS NULL),
       (SELECT count(*) FROM prescriber_address WHERE person_code IS NOT NULL AND zip_code IS NOT NULL) - (SELECT count(*) FROM sl_prescriber_address),
       (SELECT count(*) FROM sl_prescriber_address)
UNION ALL
SELECT 'sl_zip_to_terr', (SELECT count(*) FROM zip_to_terr),
       (SELECT count(*) FROM zip_to_terr WHERE zip_code IS NULL OR territory_id IS NULL),
       (SELECT count(*) FROM zip_to_terr WHERE zip_code IS NOT NULL AND territory_id IS NOT NULL) - (SELECT count(*) FROM sl_zip_to_terr),
       (SELECT count(*) FROM sl_zip_to_terr)
UNION ALL
SELECT 'sl_product_master', (SELECT count(*) FROM product_master),
       (SELECT count(*) FROM product_master WHERE prd_pack_id IS NULL),
       (SELECT count(*) FROM product_master WHERE prd_pack_id IS NOT NULL) - (SELECT count(*) FROM sl_product_master),
       (SELECT count(*) FROM sl_product_master)
UNION ALL
SELECT 'sl_sales', (SELECT count(*) FROM rx_sales),
       (SELECT count(*) FROM rx_sales WHERE psbr_id IS NULL OR prod_id IS NULL),
       0, (SELECT count(*) FROM sl_sales)
