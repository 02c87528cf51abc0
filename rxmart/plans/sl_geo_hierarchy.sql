-- Cleaned geography nodes; level and code rules test the raw values.
SELECT upper(trim(geo_code, ' ')) AS geo_code,
       upper(trim(geo_level, ' ')) AS geo_level,
       trim(geo_name, ' ') AS geo_name,
       CASE WHEN parent_id = '-' THEN NULL ELSE upper(trim(parent_id, ' ')) END AS parent_geo_code
FROM geo_hierarchy
WHERE geo_code IS NOT NULL AND geo_level IN ('TERR', 'DIST', 'REGN', 'NATION')
