SELECT * FROM g_market_share WHERE prod_mnf = 'ORVANEX_PHARMA'
