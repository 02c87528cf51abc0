-- Resolved territories whose chain to a nation breaks, with the level of the break.
SELECT territory_code, territory_name, district_code, region_code, nation_code, broken_at
FROM (
  SELECT r.*,
         CASE WHEN r.district_code IS NULL OR r.district_code NOT IN (SELECT geo_code FROM sl_geo_hierarchy WHERE geo_level = 'DIST') THEN 'DIST'
              WHEN r.region_code IS NULL OR r.region_code NOT IN (SELECT geo_code FROM sl_geo_hierarchy WHERE geo_level = 'REGN') THEN 'REGN'
              WHEN r.nation_code IS NULL OR r.nation_code NOT IN (SELECT geo_code FROM sl_geo_hierarchy WHERE geo_level = 'NATION') THEN 'NATION'
         END AS broken_at
  FROM sl_geo_hierarchy_resolved r
)
WHERE broken_at IS NOT NULL
