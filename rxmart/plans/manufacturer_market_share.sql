-- Manufacturer sums per market with whole-market totals (NULL manufacturers included) and shares.
WITH pk AS (
  SELECT s.product_id, p.market_code, p.market_name, p.prod_mnf,
         sum(s.t_rx_unit) AS u, sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS d
  FROM sl_sales s LEFT JOIN sl_product_master p ON s.product_id = p.prd_pack_id
  GROUP BY ALL
), mk AS (
  SELECT market_code, market_name, sum(u) AS mu, sum(d) AS md
  FROM pk WHERE market_code IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
), mf AS (
  SELECT market_code, market_name, prod_mnf, sum(u) AS fu, sum(d) AS fd
  FROM pk WHERE market_code IS NOT NULL AND market_name IS NOT NULL AND prod_mnf IS NOT NULL GROUP BY ALL
)
SELECT mf.market_code, mf.market_name, mf.prod_mnf,
       CAST(fu AS BIGINT) AS mnf_trx_unit, CAST(fd AS DOUBLE) AS mnf_trx_dollar,
       CAST(mu AS BIGINT) AS market_trx_unit, CAST(md AS DOUBLE) AS market_trx_dollar,
       CAST(round(CAST(CAST(CAST(fu AS DOUBLE) / nullif(CAST(mu AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_unit_pct,
       CAST(round(CAST(CAST(CAST(fd AS DOUBLE) / nullif(CAST(md AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_dollar_pct
FROM mf JOIN mk ON mf.market_code = mk.market_code AND mf.market_name = mk.market_name
