WITH RECURSIVE written AS (
    SELECT s.prescriber_id, p.brand_name
    FROM sl_sales s JOIN sl_product_master p ON s.product_id = p.prd_pack_id
    WHERE p.brand_name IS NOT NULL GROUP BY ALL HAVING SUM(s.t_rx_unit) > 0
), least AS (SELECT COUNT(DISTINCT prescriber_id) AS n FROM written),
pairs AS (
    SELECT a.brand_name AS a, b.brand_name AS b FROM written a JOIN written b USING (prescriber_id)
    WHERE a.brand_name < b.brand_name GROUP BY ALL HAVING 100 * COUNT(*) >= (SELECT n FROM least)
), sets AS (
    SELECT [a, b] AS brands, 2 AS brand_count, (SELECT LIST(x.prescriber_id) FROM written x JOIN written y USING (prescriber_id)
                                                WHERE x.brand_name = a AND y.brand_name = b) AS who FROM pairs
    UNION ALL
    SELECT LIST_APPEND(s.brands, p.b), s.brand_count + 1, LIST_INTERSECT(s.who, w.who)
    FROM sets s JOIN pairs p ON p.a = s.brands[-1] JOIN (SELECT brand_name, LIST(prescriber_id) AS who FROM written GROUP BY ALL) w
      ON w.brand_name = p.b
    WHERE 100 * LEN(LIST_INTERSECT(s.who, w.who)) >= (SELECT n FROM least)
)
SELECT brands, brand_count, LEN(who) AS prescriber_count FROM sets WHERE brand_count >= 3
