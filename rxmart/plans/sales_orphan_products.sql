-- Sales packs that match no product master pack id.
SELECT s.product_id, CAST(count(*) / 12 AS BIGINT) AS sales_rows,
       CAST(count(DISTINCT s.prescriber_id) AS BIGINT) AS prescriber_count,
       CAST(sum(s.t_rx_unit) AS BIGINT) AS total_trx_unit,
       CAST(sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar
FROM sl_sales s
WHERE s.product_id NOT IN (SELECT prd_pack_id FROM sl_product_master)
GROUP BY s.product_id
