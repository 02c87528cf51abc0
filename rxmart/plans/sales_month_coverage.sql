-- Prescriber and pack pairs by number of months with TRX units.
SELECT CAST(months_filled AS INTEGER) AS months_filled, CAST(count(*) AS BIGINT) AS pair_count
FROM (SELECT prescriber_id, product_id, count(DISTINCT CASE WHEN t_rx_unit IS NOT NULL THEN month_num END) AS months_filled
      FROM sl_sales GROUP BY prescriber_id, product_id)
GROUP BY months_filled
