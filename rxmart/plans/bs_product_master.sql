SELECT * FROM product_master
