WITH kept AS (
    SELECT a.zip_code, s.t_rx_unit, s.t_rx_vol, CAST(ROUND(s.t_rx_dollar * 100) AS BIGINT) AS cents
    FROM sl_sales s JOIN sl_prescriber_address a USING (prescriber_id)
), zips AS (
    SELECT zip_code, SUM(t_rx_unit) AS unit, SUM(t_rx_vol) AS vol, SUM(cents) AS cents FROM kept GROUP BY zip_code
), parts AS (
    SELECT zip_code, territory_code, ROW_NUMBER() OVER (PARTITION BY zip_code ORDER BY territory_code) AS place,
           COUNT(*) OVER (PARTITION BY zip_code) AS n FROM sl_zip_to_terr
)
SELECT territory_code,
       SUM(SIGN(unit) * (ABS(unit) // n + CASE WHEN place <= ABS(unit) % n THEN 1 ELSE 0 END))::BIGINT AS trx_unit,
       SUM(SIGN(vol) * (ABS(vol) // n + CASE WHEN place <= ABS(vol) % n THEN 1 ELSE 0 END))::BIGINT AS trx_vol,
       SUM(SIGN(cents) * (ABS(cents) // n + CASE WHEN place <= ABS(cents) % n THEN 1 ELSE 0 END)) / 100.0 AS trx_dollar
FROM zips JOIN parts USING (zip_code) GROUP BY territory_code
