WITH monthly AS (
    SELECT prescriber_id, product_id, month_num, SUM(t_rx_unit)::BIGINT AS trx_unit FROM sl_sales
    GROUP BY ALL HAVING COUNT(t_rx_unit) > 0
), middle AS (
    SELECT prescriber_id, product_id, MEDIAN(trx_unit)::DOUBLE AS median_unit FROM monthly GROUP BY ALL HAVING COUNT(*) >= 6
), spread AS (
    SELECT prescriber_id, product_id, median_unit, MEDIAN(ABS(trx_unit - median_unit))::DOUBLE AS spread_unit
    FROM monthly JOIN middle USING (prescriber_id, product_id) GROUP BY ALL
)
SELECT prescriber_id, product_id, month_num, trx_unit, median_unit, spread_unit
FROM monthly JOIN spread USING (prescriber_id, product_id)
WHERE ABS(trx_unit - median_unit) > 5 * spread_unit AND ABS(trx_unit - median_unit) > 5
