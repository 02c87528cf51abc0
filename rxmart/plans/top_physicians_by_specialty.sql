-- The five prescribers with the most yearly TRX dollars in each specialty.
SELECT specialty, prescriber_id, first_name, last_name, total_trx_dollar, total_trx_unit, rank_in_specialty
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY specialty
                 ORDER BY total_trx_dollar DESC NULLS LAST, prescriber_id ASC) AS INTEGER) AS rank_in_specialty
  FROM (
    SELECT r.specialty, s.prescriber_id, r.first_name, r.last_name,
           CAST(sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar,
           CAST(sum(s.t_rx_unit) AS BIGINT) AS total_trx_unit
    FROM sl_sales s JOIN sl_prescriber r ON s.prescriber_id = r.prescriber_id
    WHERE r.specialty IS NOT NULL
    GROUP BY ALL
  )
)
WHERE rank_in_specialty <= 5
