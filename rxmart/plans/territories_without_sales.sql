-- Territories of the resolved geography that no routed sales reach.
SELECT DISTINCT g.territory_code, g.territory_name, g.district_code
FROM sl_geo_hierarchy_resolved g
WHERE g.territory_code NOT IN (
  SELECT z.territory_code
  FROM (SELECT DISTINCT prescriber_id FROM sl_sales WHERE t_rx_unit IS NOT NULL) s
  JOIN sl_prescriber_address a ON s.prescriber_id = a.prescriber_id
  JOIN sl_zip_to_terr z ON a.zip_code = z.zip_code
)
