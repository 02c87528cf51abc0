-- One profile per cleaned id: the row that sorts first on the other columns, NULLs last.
SELECT prescriber_id, first_name, last_name, preferred_name, specialty
FROM (
  SELECT *, row_number() OVER (PARTITION BY prescriber_id
           ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST,
                    preferred_name ASC NULLS LAST, specialty ASC NULLS LAST) AS rn
  FROM (
    SELECT upper(trim(prescriber_id, ' ')) AS prescriber_id,
           array_to_string(list_transform(string_split(lower(trim(first_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name,
           array_to_string(list_transform(string_split(lower(trim(last_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
           array_to_string(list_transform(string_split(lower(trim(preffered_name, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS preferred_name,
           upper(trim(person_specialty, ' ')) AS specialty
    FROM prescriber
    WHERE prescriber_id IS NOT NULL
  )
)
WHERE rn = 1
