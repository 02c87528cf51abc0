-- Prescribers of each market by yearly units; each decile stands for about a tenth of them.
WITH volumes AS (
    SELECT p.market_code, p.market_name, s.prescriber_id, CAST(SUM(s.t_rx_unit) AS BIGINT) AS trx_unit
    FROM sl_sales s JOIN sl_product_master p ON s.product_id = p.prd_pack_id
    WHERE p.market_code IS NOT NULL AND p.market_name IS NOT NULL
    GROUP BY 1, 2, 3 HAVING SUM(s.t_rx_unit) > 0
), running AS (
    SELECT *, ROW_NUMBER() OVER ranking AS place, SUM(trx_unit) OVER ranking - trx_unit AS ahead,
        SUM(trx_unit) OVER (PARTITION BY market_code, market_name) AS total
    FROM volumes
    WINDOW ranking AS (PARTITION BY market_code, market_name ORDER BY trx_unit DESC, prescriber_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT market_code, market_name, r.prescriber_id, p.specialty, trx_unit, CAST(place AS INTEGER) AS rank_in_market,
    CAST(10 - (10 * ahead) // total AS INTEGER) AS decile
FROM running r LEFT JOIN sl_prescriber p ON p.prescriber_id = r.prescriber_id
