SELECT * FROM geo_hierarchy
