-- One row per pack id (text), the row that sorts first, with the market name where known.
SELECT p.market_code, p.prd_pack_id, p.product_name, p.strength, p.brand_id, p.brand_name, p.prod_mnf,
       m.market_name
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_pack_id
             ORDER BY market_code ASC NULLS LAST, product_name ASC NULLS LAST, strength ASC NULLS LAST,
                      brand_id ASC NULLS LAST, brand_name ASC NULLS LAST, prod_mnf ASC NULLS LAST) AS rn
    FROM (
      SELECT upper(trim(market_cd, ' ')) AS market_code,
             trim(prd_pack_id, ' ') AS prd_pack_id,
             trim(product_name, ' ') AS product_name,
             trim(strength, ' ') AS strength,
             CAST(brand_id AS VARCHAR) AS brand_id,
             upper(trim(brand_name, ' ')) AS brand_name,
             upper(trim(prod_mnf, ' ')) AS prod_mnf
      FROM product_master
      WHERE prd_pack_id IS NOT NULL
    )
  ) WHERE rn = 1
) p
LEFT JOIN sl_market_definition m ON p.market_code = m.market_code
