SELECT CONCAT_WS(',', CASE WHEN GROUPING(market_code) = 0 THEN 'market_code' END, CASE WHEN GROUPING(prod_mnf) = 0 THEN 'prod_mnf' END,
                 CASE WHEN GROUPING(specialty) = 0 THEN 'specialty' END, CASE WHEN GROUPING(quarter) = 0 THEN 'quarter' END) AS grouped_by,
       market_code, prod_mnf, specialty, quarter, SUM(t_rx_unit)::BIGINT AS trx_unit, SUM(cents) / 100.0 AS trx_dollar,
       COUNT(DISTINCT CASE WHEN t_rx_unit > 0 THEN prescriber_id END) AS prescriber_count
FROM (
    SELECT p.market_code, p.prod_mnf, d.specialty, 'Q' || ((s.month_num + 2) // 3) AS quarter, s.t_rx_unit, s.prescriber_id,
           CAST(ROUND(s.t_rx_dollar * 100) AS BIGINT) AS cents
    FROM sl_sales s LEFT JOIN sl_product_master p ON s.product_id = p.prd_pack_id LEFT JOIN sl_prescriber d USING (prescriber_id))
GROUP BY CUBE (market_code, prod_mnf, specialty, quarter)
