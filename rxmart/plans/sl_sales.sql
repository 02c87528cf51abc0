-- Long monthly sales: every wide row with both keys gives 12 rows, one per month.
SELECT prescriber_id, product_id, CAST(u.month_num AS INTEGER) AS month_num, u.n_rx_unit, u.n_rx_vol, u.n_rx_dollar, u.r_rx_unit, u.r_rx_vol, u.r_rx_dollar, u.t_rx_unit, u.t_rx_vol, u.t_rx_dollar
FROM (
  SELECT upper(trim(psbr_id, ' ')) AS prescriber_id, trim(prod_id, ' ') AS product_id,
  unnest([
    {month_num: 1, n_rx_unit: CAST(MONTH_1_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_1_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_1_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_1_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_1_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_1_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_1_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_1_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_1_TRX_DOLLAR AS DOUBLE)},
    {month_num: 2, n_rx_unit: CAST(MONTH_2_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_2_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_2_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_2_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_2_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_2_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_2_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_2_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_2_TRX_DOLLAR AS DOUBLE)},
    {month_num: 3, n_rx_unit: CAST(MONTH_3_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_3_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_3_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_3_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_3_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_3_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_3_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_3_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_3_TRX_DOLLAR AS DOUBLE)},
    {month_num: 4, n_rx_unit: CAST(MONTH_4_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_4_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_4_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_4_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_4_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_4_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_4_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_4_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_4_TRX_DOLLAR AS DOUBLE)},
    {month_num: 5, n_rx_unit: CAST(MONTH_5_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_5_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_5_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_5_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_5_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_5_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_5_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_5_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_5_TRX_DOLLAR AS DOUBLE)},
    {month_num: 6, n_rx_unit: CAST(MONTH_6_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_6_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_6_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_6_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_6_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_6_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_6_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_6_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_6_TRX_DOLLAR AS DOUBLE)},
    {month_num: 7, n_rx_unit: CAST(MONTH_7_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_7_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_7_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_7_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_7_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_7_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_7_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_7_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_7_TRX_DOLLAR AS DOUBLE)},
    {month_num: 8, n_rx_unit: CAST(MONTH_8_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_8_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_8_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_8_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_8_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_8_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_8_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_8_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_8_TRX_DOLLAR AS DOUBLE)},
    {month_num: 9, n_rx_unit: CAST(MONTH_9_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_9_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_9_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_9_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_9_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_9_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_9_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_9_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_9_TRX_DOLLAR AS DOUBLE)},
    {month_num: 10, n_rx_unit: CAST(MONTH_10_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_10_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_10_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_10_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_10_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_10_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_10_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_10_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_10_TRX_DOLLAR AS DOUBLE)},
    {month_num: 11, n_rx_unit: CAST(MONTH_11_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_11_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_11_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_11_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_11_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_11_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_11_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_11_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_11_TRX_DOLLAR AS DOUBLE)},
    {month_num: 12, n_rx_unit: CAST(MONTH_12_NRX_UNIT AS INTEGER), n_rx_vol: CAST(MONTH_12_NRX_VOL AS INTEGER), n_rx_dollar: CAST(MONTH_12_NRX_DOLLAR AS DOUBLE), r_rx_unit: CAST(MONTH_12_RRX_UNIT AS INTEGER), r_rx_vol: CAST(MONTH_12_RRX_VOL AS INTEGER), r_rx_dollar: CAST(MONTH_12_RRX_DOLLAR AS DOUBLE), t_rx_unit: CAST(MONTH_12_TRX_UNIT AS INTEGER), t_rx_vol: CAST(MONTH_12_TRX_VOL AS INTEGER), t_rx_dollar: CAST(MONTH_12_TRX_DOLLAR AS DOUBLE)}
  ]) AS u
  FROM rx_sales
  WHERE psbr_id IS NOT NULL AND prod_id IS NOT NULL
)
