-- Column names and SQL type names of the raw product master, in table order.
SELECT column_name AS col_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       CAST(NULL AS VARCHAR) AS comment
FROM information_schema.columns
WHERE table_name = 'product_master'
ORDER BY ordinal_position
