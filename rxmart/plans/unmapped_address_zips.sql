-- Address ZIPs with no territory, with their prescribers and the yearly TRX sales left unrouted.
SELECT a.zip_code, CAST(count(*) AS BIGINT) AS prescriber_count,
       CAST(sum(t.u) AS BIGINT) AS total_trx_unit, CAST(sum(t.d) AS DOUBLE) AS total_trx_dollar
FROM sl_prescriber_address a
LEFT JOIN (SELECT prescriber_id, sum(t_rx_unit) AS u, sum(CAST(t_rx_dollar AS DECIMAL(18,2))) AS d
           FROM sl_sales GROUP BY prescriber_id) t ON a.prescriber_id = t.prescriber_id
WHERE a.zip_code NOT IN (SELECT zip_code FROM sl_zip_to_terr)
GROUP BY a.zip_code
