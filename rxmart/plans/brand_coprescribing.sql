-- Prescribers who write both of two brands of a market, and each.
WITH writers AS (
    SELECT p.market_code, p.market_name, p.brand_name, s.prescriber_id
    FROM sl_sales s JOIN sl_product_master p ON s.product_id = p.prd_pack_id
    WHERE p.market_code IS NOT NULL AND p.market_name IS NOT NULL AND p.brand_name IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING SUM(s.t_rx_unit) > 0
), per_brand AS (
    SELECT market_code, market_name, brand_name, COUNT(*) AS n FROM writers GROUP BY 1, 2, 3
), both_brands AS (
    SELECT a.market_code, a.market_name, a.brand_name AS brand_a, b.brand_name AS brand_b, COUNT(*) AS both_count
    FROM writers a JOIN writers b USING (market_code, market_name, prescriber_id)
    WHERE a.brand_name < b.brand_name GROUP BY 1, 2, 3, 4
)
SELECT t.market_code, t.market_name, brand_a, brand_b, both_count, a.n AS a_count, b.n AS b_count
FROM both_brands t
JOIN per_brand a ON a.market_code = t.market_code AND a.market_name = t.market_name AND a.brand_name = brand_a
JOIN per_brand b ON b.market_code = t.market_code AND b.market_name = t.market_name AND b.brand_name = brand_b
