SELECT * FROM g_product_sales_by_specialty WHERE prod_mnf = 'ORVANEX_PHARMA' ORDER BY total_trx_unit DESC NULLS LAST
