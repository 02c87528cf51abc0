-- Each manufacturer's own ten districts by TRX units.
SELECT prod_mnf, rank_in_mnf, district_code, district_name, total_trx_unit, total_trx_vol, total_trx_dollar
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY prod_mnf ORDER BY total_trx_unit DESC NULLS LAST,
                 district_code ASC NULLS LAST, district_name ASC NULLS LAST) AS INTEGER) AS rank_in_mnf
  FROM district_sales_all WHERE prod_mnf IS NOT NULL
)
WHERE rank_in_mnf <= 10
