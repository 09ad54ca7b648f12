-- National ID form, MOD 11-2 check character and embedded birth date.
WITH d AS (SELECT DISTINCT person_id, birth_date FROM persons),
x AS (
  SELECT person_id, birth_date, coalesce(regexp_full_match(person_id, '\d{17}[\dXx]'), false) AS well_formed,
    CASE WHEN coalesce(regexp_full_match(person_id, '\d{17}[\dXx]'), false) THEN
      substr('10X98765432', CAST((
        CAST(substr(person_id, 1, 1) AS INT) * 7 + CAST(substr(person_id, 2, 1) AS INT) * 9 +
        CAST(substr(person_id, 3, 1) AS INT) * 10 + CAST(substr(person_id, 4, 1) AS INT) * 5 +
        CAST(substr(person_id, 5, 1) AS INT) * 8 + CAST(substr(person_id, 6, 1) AS INT) * 4 +
        CAST(substr(person_id, 7, 1) AS INT) * 2 + CAST(substr(person_id, 8, 1) AS INT) * 1 +
        CAST(substr(person_id, 9, 1) AS INT) * 6 + CAST(substr(person_id, 10, 1) AS INT) * 3 +
        CAST(substr(person_id, 11, 1) AS INT) * 7 + CAST(substr(person_id, 12, 1) AS INT) * 9 +
        CAST(substr(person_id, 13, 1) AS INT) * 10 + CAST(substr(person_id, 14, 1) AS INT) * 5 +
        CAST(substr(person_id, 15, 1) AS INT) * 8 + CAST(substr(person_id, 16, 1) AS INT) * 4 +
        CAST(substr(person_id, 17, 1) AS INT) * 2) % 11 AS INT) + 1, 1) END AS check_char
  FROM d
)
SELECT person_id, birth_date, well_formed,
       coalesce(well_formed AND upper(substr(person_id, 18, 1)) = check_char, false) AS check_ok,
       CASE WHEN coalesce(regexp_full_match(birth_date, '\d{8}'), false)
            THEN coalesce(substr(person_id, 7, 8) = birth_date AND try_strptime(substr(person_id, 7, 8), '%Y%m%d') IS NOT NULL, false)
       END AS birth_ok
FROM x
