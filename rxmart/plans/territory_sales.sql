-- TRX sums and distinct prescribers per territory of the prescribers' address ZIPs.
SELECT z.territory_code, CAST(count(DISTINCT s.prescriber_id) AS BIGINT) AS prescriber_count,
       CAST(sum(s.t_rx_unit) AS BIGINT) AS total_trx_unit, CAST(sum(s.t_rx_vol) AS BIGINT) AS total_trx_vol,
       CAST(sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar
FROM sl_sales s
JOIN sl_prescriber_address a ON s.prescriber_id = a.prescriber_id
JOIN sl_zip_to_terr z ON a.zip_code = z.zip_code
GROUP BY z.territory_code
