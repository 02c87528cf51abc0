-- Each brand quarter with the previous quarter of the same brand and manufacturer.
SELECT c.brand_name, c.prod_mnf, c.quarter, c.trx_unit, p.trx_unit AS prev_trx_unit,
       CAST(round(CAST(CAST(CAST((c.trx_unit - p.trx_unit) AS DOUBLE) / nullif(CAST(p.trx_unit AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS unit_growth_pct,
       c.trx_dollar, p.trx_dollar AS prev_trx_dollar,
       CAST(round(CAST(CAST(CAST((c.trx_dollar - p.trx_dollar) AS DOUBLE) / nullif(CAST(p.trx_dollar AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS dollar_growth_pct
FROM g_brand_sales_trend_qtr c
LEFT JOIN g_brand_sales_trend_qtr p
  ON c.brand_name = p.brand_name AND c.prod_mnf IS NOT DISTINCT FROM p.prod_mnf
 AND CAST(substr(p.quarter, 2, 1) AS INTEGER) = CAST(substr(c.quarter, 2, 1) AS INTEGER) - 1
