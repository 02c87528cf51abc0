-- Parent-code walk from every node; stops at a NULL parent, a missing node or a revisit.
WITH RECURSIVE nodes AS (
  SELECT geo_code, min(parent_geo_code) AS parent, min(geo_level) AS geo_level
  FROM sl_geo_hierarchy GROUP BY geo_code
), walk(start, path, nxt) AS (
  SELECT geo_code, [geo_code], parent FROM nodes
  UNION ALL
  SELECT w.start, list_append(w.path, w.nxt), n.parent
  FROM walk w JOIN nodes n ON w.nxt = n.geo_code
  WHERE NOT list_contains(w.path, w.nxt)
)
SELECT w.start AS geo_code, n.geo_level, w.path, CAST(len(w.path) - 1 AS INTEGER) AS depth,
       w.path[len(w.path)] AS root_code, w.nxt IS NOT NULL AS broken
FROM walk w JOIN nodes n ON w.start = n.geo_code
WHERE w.nxt IS NULL OR w.nxt NOT IN (SELECT geo_code FROM nodes) OR list_contains(w.path, w.nxt)
