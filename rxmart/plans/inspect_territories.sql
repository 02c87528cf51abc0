SELECT * FROM sl_geo_hierarchy_resolved
ORDER BY territory_code ASC NULLS LAST, nation_code ASC NULLS LAST, region_code ASC NULLS LAST,
         district_code ASC NULLS LAST, territory_name ASC NULLS LAST, district_name ASC NULLS LAST,
         region_name ASC NULLS LAST, nation_name ASC NULLS LAST
LIMIT 20
