SELECT * FROM g_brand_sales_trend_qtr WHERE prod_mnf = 'ORVANEX_PHARMA' ORDER BY brand_name, quarter
