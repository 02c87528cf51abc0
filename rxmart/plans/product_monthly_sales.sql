-- All nine measures summed per pack and month.
SELECT product_id, month_num,
       CAST(sum(n_rx_unit) AS BIGINT) AS n_rx_unit, CAST(sum(n_rx_vol) AS BIGINT) AS n_rx_vol,
       CAST(sum(CAST(n_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS n_rx_dollar,
       CAST(sum(r_rx_unit) AS BIGINT) AS r_rx_unit, CAST(sum(r_rx_vol) AS BIGINT) AS r_rx_vol,
       CAST(sum(CAST(r_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS r_rx_dollar,
       CAST(sum(t_rx_unit) AS BIGINT) AS t_rx_unit, CAST(sum(t_rx_vol) AS BIGINT) AS t_rx_vol,
       CAST(sum(CAST(t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS t_rx_dollar
FROM sl_sales GROUP BY product_id, month_num
