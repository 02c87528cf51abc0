-- TRX sums for every district and brand reached through address ZIP and territories.
SELECT g.district_code, g.district_name, p.brand_name,
       CAST(sum(s.t_rx_unit) AS BIGINT) AS total_trx_unit, CAST(sum(s.t_rx_vol) AS BIGINT) AS total_trx_vol,
       CAST(sum(CAST(s.t_rx_dollar AS DECIMAL(18,2))) AS DOUBLE) AS total_trx_dollar
FROM sl_sales s
LEFT JOIN sl_product_master p ON s.product_id = p.prd_pack_id
JOIN sl_prescriber_address a ON s.prescriber_id = a.prescriber_id
JOIN sl_zip_to_terr z ON a.zip_code = z.zip_code
JOIN sl_geo_hierarchy_resolved g ON z.territory_code = g.territory_code
WHERE g.district_code IS NOT NULL
GROUP BY ALL
