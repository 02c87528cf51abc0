-- TRX sums per brand, month and manufacturer, for packs with a brand.
SELECT p.brand_name, s.month_num, p.prod_mnf,
       CAST(sum(s.t_rx_unit) AS BIGINT) AS trx_unit, CAST(sum(s.t_rx_vol) AS BIGINT) AS trx_vol,
       CAST(sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS trx_dollar
FROM sl_sales s JOIN sl_product_master p ON s.product_id = p.prd_pack_id
WHERE p.brand_name IS NOT NULL
GROUP BY 1, 2, 3
