-- Routed sales credited to each non-NULL territory, district, region and nation code.
WITH routed AS (
  SELECT g.*, s.t_rx_unit, s.t_rx_vol, s.t_rx_dollar
  FROM sl_sales s
  JOIN sl_prescriber_address a ON s.prescriber_id = a.prescriber_id
  JOIN sl_zip_to_terr z ON a.zip_code = z.zip_code
  JOIN sl_geo_hierarchy_resolved g ON z.territory_code = g.territory_code
), credits AS (
  SELECT 'TERR' AS geo_level, territory_code AS geo_code, territory_name AS geo_name, t_rx_unit, t_rx_vol, t_rx_dollar FROM routed
  UNION ALL SELECT 'DIST', district_code, district_name, t_rx_unit, t_rx_vol, t_rx_dollar FROM routed
  UNION ALL SELECT 'REGN', region_code, region_name, t_rx_unit, t_rx_vol, t_rx_dollar FROM routed
  UNION ALL SELECT 'NATION', nation_code, nation_name, t_rx_unit, t_rx_vol, t_rx_dollar FROM routed
)
SELECT geo_level, geo_code, min(geo_name) AS geo_name,
       CAST(sum(t_rx_unit) AS BIGINT) AS total_trx_unit, CAST(sum(t_rx_vol) AS BIGINT) AS total_trx_vol,
       CAST(sum(CAST(t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar
FROM credits WHERE geo_code IS NOT NULL
GROUP BY geo_level, geo_code
