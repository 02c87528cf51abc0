-- Distinct five-character ZIP and territory pairs.
SELECT DISTINCT lpad(trim(zip_code, ' '), 5, '0') AS zip_code, upper(trim(territory_id, ' ')) AS territory_code
FROM zip_to_terr
WHERE zip_code IS NOT NULL AND territory_id IS NOT NULL
