SELECT prescriber_id, product_id, month_num, n_rx_unit, r_rx_unit, t_rx_unit,
       CAST(t_rx_unit - n_rx_unit - r_rx_unit AS INTEGER) AS unit_gap
FROM sl_sales
WHERE n_rx_unit IS NOT NULL AND r_rx_unit IS NOT NULL AND t_rx_unit IS NOT NULL
  AND t_rx_unit <> n_rx_unit + r_rx_unit
