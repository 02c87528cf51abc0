-- One address per cleaned id: ids and ZIPs required first, then the row that sorts first.
SELECT prescriber_id, address_1, address_2, city, state, zip_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY prescriber_id
           ORDER BY address_1 ASC NULLS LAST, address_2 ASC NULLS LAST, city ASC NULLS LAST,
                    state ASC NULLS LAST, zip_code ASC NULLS LAST) AS rn
  FROM (
    SELECT upper(trim(person_code, ' ')) AS prescriber_id,
           trim(address_1, ' ') AS address_1,
           trim(address_2, ' ') AS address_2,
           array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
           upper(trim(state, ' ')) AS state,
           lpad(trim(zip_code, ' '), 5, '0') AS zip_code
    FROM prescriber_address
    WHERE person_code IS NOT NULL AND zip_code IS NOT NULL
  )
)
WHERE rn = 1
