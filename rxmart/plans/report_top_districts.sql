SELECT * FROM g_top_10_districts_by_sales WHERE prod_mnf = 'ORVANEX_PHARMA'
