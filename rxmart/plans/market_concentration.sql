-- Pack count, sum of squared unit shares and leading pack per market.
WITH m AS (
  SELECT * FROM g_market_share
  WHERE market_code IS NOT NULL AND market_name IS NOT NULL AND market_trx_unit IS NOT NULL AND market_trx_unit <> 0
), lead AS (
  SELECT market_code, market_name, product_id, market_share_pct,
         row_number() OVER (PARTITION BY market_code, market_name
                            ORDER BY product_trx_unit DESC NULLS LAST, product_id ASC) AS rn
  FROM m
)
SELECT m.market_code, m.market_name, CAST(count(*) AS BIGINT) AS product_count,
       sum(power(CAST(coalesce(m.product_trx_unit, 0) AS DOUBLE) / m.market_trx_unit * 100, 2)) AS hhi,
       l.product_id AS top_product_id, l.market_share_pct AS top_share_pct
FROM m JOIN lead l ON m.market_code = l.market_code AND m.market_name = l.market_name AND l.rn = 1
GROUP BY m.market_code, m.market_name, l.product_id, l.market_share_pct
