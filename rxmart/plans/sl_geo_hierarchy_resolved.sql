-- One row per territory row with its district, region and nation.
SELECT r.nation_code, d.region_code, t.district_code, t.territory_code,
       t.territory_name, d.district_name, r.region_name, n.nation_name
FROM (SELECT geo_code AS territory_code, geo_name AS territory_name, parent_geo_code AS district_code
      FROM sl_geo_hierarchy WHERE geo_level = 'TERR') t
LEFT JOIN (SELECT geo_code AS district_code, geo_name AS district_name, parent_geo_code AS region_code
           FROM sl_geo_hierarchy WHERE geo_level = 'DIST') d ON t.district_code = d.district_code
LEFT JOIN (SELECT geo_code AS region_code, geo_name AS region_name, parent_geo_code AS nation_code
           FROM sl_geo_hierarchy WHERE geo_level = 'REGN') r ON d.region_code = r.region_code
LEFT JOIN (SELECT geo_code AS nation_code, geo_name AS nation_name
           FROM sl_geo_hierarchy WHERE geo_level = 'NATION') n ON r.nation_code = n.nation_code
