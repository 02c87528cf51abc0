-- Keys in two or more cleaned rule-passing rows, with distinct versions among them.
WITH mk AS (
  SELECT upper(trim(MKT_CD, ' ')) AS k, upper(trim(MKT_NM, ' ')) AS a, NULL AS b, NULL AS c, NULL AS d, NULL AS e, NULL AS f
  FROM market_definition WHERE MKT_CD IS NOT NULL AND MKT_NM IS NOT NULL
), pr AS (
  SELECT upper(trim(prescriber_id, ' ')) AS k,
         array_to_string(list_transform(string_split(lower(trim(first_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS a,
         array_to_string(list_transform(string_split(lower(trim(last_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS b,
         array_to_string(list_transform(string_split(lower(trim(preffered_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS c,
         upper(trim(person_specialty, ' ')) AS d, NULL AS e, NULL AS f
  FROM prescriber WHERE prescriber_id IS NOT NULL
), ad AS (
  SELECT upper(trim(person_code, ' ')) AS k, trim(address_1, ' ') AS a, trim(address_2, ' ') AS b,
         array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS c,
         upper(trim(state, ' ')) AS d, lpad(trim(zip_code, ' '), 5, '0') AS e, NULL AS f
  FROM prescriber_address WHERE person_code IS NOT NULL AND zip_code IS NOT NULL
), pm AS (
  SELECT trim(prd_pack_id, ' ') AS k, upper(trim(market_cd, ' ')) AS a, trim(product_name, ' ') AS b,
         trim(strength, ' ') AS c, CAST(brand_id AS VARCHAR) AS d, upper(trim(brand_name, ' ')) AS e,
         upper(trim(prod_mnf, ' ')) AS f
  FROM product_master WHERE prd_pack_id IS NOT NULL
), tagged AS (
  SELECT 'sl_market_definition' AS table_name, * FROM mk
  UNION ALL SELECT 'sl_prescriber', * FROM pr
  UNION ALL SELECT 'sl_prescriber_address', * FROM ad
  UNION ALL SELECT 'sl_product_master', * FROM pm
), versions AS (
  SELECT table_name, k, a, b, c, d, e, f, count(*) AS n FROM tagged GROUP BY ALL
)
SELECT table_name, k AS key_value, CAST(sum(n) AS BIGINT) AS candidate_rows, CAST(count(*) AS BIGINT) AS distinct_versions
FROM versions GROUP BY table_name, k HAVING sum(n) >= 2
