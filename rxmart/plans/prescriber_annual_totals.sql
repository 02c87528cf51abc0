-- One row per prescriber with sales: profile, location, pack count and yearly totals.
SELECT t.prescriber_id, r.first_name, r.last_name, r.specialty, a.city, a.state, t.product_count,
       t.total_nrx_unit, t.total_rrx_unit, t.total_trx_unit, t.total_trx_vol, t.total_trx_dollar
FROM (
  SELECT prescriber_id, CAST(count(DISTINCT product_id) AS BIGINT) AS product_count,
         CAST(sum(n_rx_unit) AS BIGINT) AS total_nrx_unit, CAST(sum(r_rx_unit) AS BIGINT) AS total_rrx_unit,
         CAST(sum(t_rx_unit) AS BIGINT) AS total_trx_unit, CAST(sum(t_rx_vol) AS BIGINT) AS total_trx_vol,
         CAST(sum(CAST(t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar
  FROM sl_sales GROUP BY prescriber_id
) t
LEFT JOIN sl_prescriber r ON t.prescriber_id = r.prescriber_id
LEFT JOIN sl_prescriber_address a ON t.prescriber_id = a.prescriber_id
