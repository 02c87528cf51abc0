-- Each specialty's share of a pack's TRX units.
SELECT product_id, specialty, total_trx_unit, product_trx_unit,
       CAST(round(CAST(CAST(CAST(total_trx_unit AS DOUBLE) / nullif(CAST(product_trx_unit AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_unit_pct
FROM (
  SELECT product_id, specialty, total_trx_unit,
         CAST(sum(total_trx_unit) OVER (PARTITION BY product_id) AS BIGINT) AS product_trx_unit
  FROM g_product_sales_by_specialty
)
