SELECT * FROM sl_geo_hierarchy
ORDER BY geo_level ASC NULLS LAST, geo_code ASC NULLS LAST, geo_name ASC NULLS LAST, parent_geo_code ASC NULLS LAST
LIMIT 10
