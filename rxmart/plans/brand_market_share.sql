-- Brand sums per market with whole-market totals (packs with NULL brand included) and shares.
WITH pk AS (
  SELECT s.product_id, p.market_code, p.market_name, p.brand_name,
         sum(s.t_rx_unit) AS u, sum(s.t_rx_vol) AS v, sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS d
  FROM sl_sales s LEFT JOIN sl_product_master p ON s.product_id = p.prd_pack_id
  GROUP BY ALL
), mk AS (
  SELECT market_code, market_name, sum(u) AS mu, sum(v) AS mv, sum(d) AS md
  FROM pk WHERE market_code IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
), br AS (
  SELECT market_code, market_name, brand_name, sum(u) AS bu, sum(v) AS bv, sum(d) AS bd
  FROM pk WHERE market_code IS NOT NULL AND market_name IS NOT NULL AND brand_name IS NOT NULL GROUP BY ALL
)
SELECT br.market_code, br.market_name, br.brand_name,
       CAST(bu AS BIGINT) AS brand_trx_unit, CAST(bv AS BIGINT) AS brand_trx_vol, CAST(bd AS DOUBLE) AS brand_trx_dollar,
       CAST(mu AS BIGINT) AS market_trx_unit, CAST(mv AS BIGINT) AS market_trx_vol, CAST(md AS DOUBLE) AS market_trx_dollar,
       CAST(round(CAST(CAST(CAST(bu AS DOUBLE) / nullif(CAST(mu AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_unit_pct,
       CAST(round(CAST(CAST(CAST(bv AS DOUBLE) / nullif(CAST(mv AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_vol_pct,
       CAST(round(CAST(CAST(CAST(bd AS DOUBLE) / nullif(CAST(md AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_dollar_pct
FROM br JOIN mk ON br.market_code = mk.market_code AND br.market_name = mk.market_name
