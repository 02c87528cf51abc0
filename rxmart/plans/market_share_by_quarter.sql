-- Per sold pack and quarter: TRX units and dollars with quarterly market totals and shares.
WITH pq AS (
  SELECT product_id,
         CASE WHEN month_num BETWEEN 1 AND 3 THEN 'Q1' WHEN month_num BETWEEN 4 AND 6 THEN 'Q2'
              WHEN month_num BETWEEN 7 AND 9 THEN 'Q3' WHEN month_num BETWEEN 10 AND 12 THEN 'Q4' END AS quarter,
         sum(t_rx_unit) AS u, sum(CAST(t_rx_dollar AS DECIMAL(18,2))) AS d
  FROM sl_sales GROUP BY ALL
), r AS (
  SELECT pq.*, p.market_code, p.market_name, p.prod_mnf
  FROM pq LEFT JOIN sl_product_master p ON pq.product_id = p.prd_pack_id
), mk AS (
  SELECT market_code, market_name, quarter, sum(u) AS mu, sum(d) AS md
  FROM r WHERE market_code IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
)
SELECT r.product_id, r.quarter, r.market_code, r.market_name, r.prod_mnf,
       CAST(u AS BIGINT) AS product_trx_unit, CAST(d AS DOUBLE) AS product_trx_dollar,
       CAST(mu AS BIGINT) AS market_trx_unit, CAST(md AS DOUBLE) AS market_trx_dollar,
       CAST(round(CAST(CAST(CAST(u AS DOUBLE) / nullif(CAST(mu AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_unit_pct,
       CAST(round(CAST(CAST(CAST(d AS DOUBLE) / nullif(CAST(md AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_dollar_pct
FROM r LEFT JOIN mk ON r.market_code = mk.market_code AND r.market_name = mk.market_name AND r.quarter = mk.quarter
