-- Prescribers with sales but no profile or no address.
SELECT t.prescriber_id, r.prescriber_id IS NULL AS missing_profile, a.prescriber_id IS NULL AS missing_address,
       t.total_trx_dollar
FROM (SELECT prescriber_id, CAST(sum(CAST(t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar
      FROM sl_sales GROUP BY prescriber_id) t
LEFT JOIN sl_prescriber r ON t.prescriber_id = r.prescriber_id
LEFT JOIN sl_prescriber_address a ON t.prescriber_id = a.prescriber_id
WHERE r.prescriber_id IS NULL OR a.prescriber_id IS NULL
