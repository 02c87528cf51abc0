-- Prescribers per pack whose yearly TRX units are positive.
SELECT w.product_id, p.market_code, p.brand_name, p.prod_mnf, w.prescriber_count
FROM (
  SELECT product_id, CAST(count(*) AS BIGINT) AS prescriber_count
  FROM (SELECT product_id, prescriber_id FROM sl_sales GROUP BY ALL HAVING sum(t_rx_unit) > 0)
  GROUP BY product_id
) w
LEFT JOIN sl_product_master p ON w.product_id = p.prd_pack_id
