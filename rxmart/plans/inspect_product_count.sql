SELECT CAST(count(*) AS BIGINT) AS row_count FROM product_master
