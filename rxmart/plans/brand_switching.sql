WITH units AS (
    SELECT p.market_code, p.market_name, s.prescriber_id, s.month_num, p.brand_name, SUM(s.t_rx_unit) AS units
    FROM sl_sales s JOIN sl_product_master p ON s.product_id = p.prd_pack_id
    WHERE p.market_code IS NOT NULL AND p.market_name IS NOT NULL AND p.brand_name IS NOT NULL
    GROUP BY ALL HAVING SUM(s.t_rx_unit) > 0
), leaders AS (
    SELECT * FROM units u
    WHERE NOT EXISTS (SELECT 1 FROM units o WHERE o.market_code = u.market_code AND o.prescriber_id = u.prescriber_id
                      AND o.month_num = u.month_num AND o.brand_name <> u.brand_name AND o.units >= u.units)
), followed AS (
    SELECT n.*, p.brand_name AS from_brand, p.month_num AS last_month
    FROM leaders n JOIN leaders p ON p.market_code = n.market_code AND p.prescriber_id = n.prescriber_id AND p.month_num < n.month_num
    WHERE NOT EXISTS (SELECT 1 FROM leaders m WHERE m.market_code = n.market_code AND m.prescriber_id = n.prescriber_id
                      AND m.month_num > p.month_num AND m.month_num < n.month_num)
)
SELECT market_code, market_name, prescriber_id, month_num, from_brand, last_month, brand_name AS to_brand,
       (SELECT MIN(b.month_num) FROM leaders b WHERE b.market_code = f.market_code AND b.prescriber_id = f.prescriber_id
        AND b.brand_name = f.from_brand AND b.month_num > f.month_num) AS back_month
FROM followed f WHERE brand_name <> from_brand
