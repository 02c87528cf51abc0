-- Prescribers with sales and TRX sums per city and state.
SELECT a.city, a.state, CAST(count(DISTINCT s.prescriber_id) AS BIGINT) AS prescriber_count,
       CAST(sum(s.t_rx_unit) AS BIGINT) AS total_trx_unit,
       CAST(sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar
FROM sl_sales s JOIN sl_prescriber_address a ON s.prescriber_id = a.prescriber_id
WHERE a.city IS NOT NULL
GROUP BY a.city, a.state
