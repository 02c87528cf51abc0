SELECT zip_code, CAST(count(*) AS BIGINT) AS territory_count, list_sort(list(territory_code)) AS territories
FROM sl_zip_to_terr GROUP BY zip_code HAVING count(*) >= 2
