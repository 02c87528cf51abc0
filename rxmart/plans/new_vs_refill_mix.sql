-- New and refill units per brand and manufacturer with the share of new prescriptions.
SELECT brand_name, prod_mnf, nrx_unit, rrx_unit, trx_unit,
       CAST(round(CAST(CAST(CAST(nrx_unit AS DOUBLE) / nullif(CAST((nrx_unit + rrx_unit) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS new_share_pct
FROM (
  SELECT p.brand_name, p.prod_mnf, CAST(sum(s.n_rx_unit) AS BIGINT) AS nrx_unit,
         CAST(sum(s.r_rx_unit) AS BIGINT) AS rrx_unit, CAST(sum(s.t_rx_unit) AS BIGINT) AS trx_unit
  FROM sl_sales s JOIN sl_product_master p ON s.product_id = p.prd_pack_id
  WHERE p.brand_name IS NOT NULL
  GROUP BY ALL
)
