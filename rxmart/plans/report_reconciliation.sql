-- Each report's TRX totals against the conformed sales totals.
WITH r AS (
  SELECT 'g_market_share' AS report_name, sum(product_trx_unit) AS u, sum(CAST(product_trx_dollar AS DECIMAL(18,2))) AS d FROM g_market_share
  UNION ALL SELECT 'g_brand_sales_trend_qtr', sum(trx_unit), sum(CAST(trx_dollar AS DECIMAL(18,2))) FROM g_brand_sales_trend_qtr
  UNION ALL SELECT 'g_product_sales_by_specialty', sum(total_trx_unit), sum(CAST(total_trx_dollar AS DECIMAL(18,2))) FROM g_product_sales_by_specialty
  UNION ALL SELECT 'g_top_10_districts_by_sales', sum(total_trx_unit), sum(CAST(total_trx_dollar AS DECIMAL(18,2))) FROM g_top_10_districts_by_sales
  UNION ALL SELECT 'g_top5_physicians_by_city', sum(total_trx_unit), sum(CAST(total_trx_dollar AS DECIMAL(18,2))) FROM g_top5_physicians_by_city
), b AS (
  SELECT sum(t_rx_unit) AS bu, sum(CAST(t_rx_dollar AS DECIMAL(18,2))) AS bd FROM sl_sales
)
SELECT report_name, CAST(u AS BIGINT) AS report_trx_unit, CAST(d AS DOUBLE) AS report_trx_dollar,
       CAST(bu AS BIGINT) AS base_trx_unit, CAST(bd AS DOUBLE) AS base_trx_dollar, CAST(u - bu AS BIGINT) AS unit_gap
FROM r, b
