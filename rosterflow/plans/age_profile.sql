-- Age bands on 20260630 of people holding posts, per unit.
WITH u AS (SELECT DISTINCT unit_name, unit_code FROM units),
a AS (
  SELECT ap.person_id, ap.status, u.unit_code,
    CASE WHEN regexp_full_match(start_date, '\d{4}') THEN start_date || '0101'
         WHEN regexp_full_match(start_date, '\d{6}') THEN start_date || '01'
         WHEN regexp_full_match(start_date, '\d{8}') THEN start_date END AS s,
    CASE WHEN regexp_full_match(coalesce(end_date, ''), '\s*') THEN NULL
         WHEN regexp_full_match(end_date, '\d{4}') THEN end_date || '0101'
         WHEN regexp_full_match(end_date, '\d{6}') THEN end_date || '01'
         WHEN regexp_full_match(end_date, '\d{8}') THEN end_date END AS e,
    regexp_full_match(coalesce(end_date, ''), '\s*') AS end_blank
  FROM appointments ap JOIN u ON ap.unit_name = u.unit_name
),
p AS (SELECT DISTINCT person_id, unit_code FROM a
      WHERE s IS NOT NULL AND (end_blank OR e IS NOT NULL)
        AND ((status = '在任' AND s <= '20260630') OR (status = '已免' AND s <= '20260630' AND e IS NOT NULL AND '20260630' < e))),
b AS (SELECT person_id, min(birth_date) AS birth FROM persons
      WHERE regexp_full_match(birth_date, '\d{8}') AND try_strptime(birth_date, '%Y%m%d') IS NOT NULL GROUP BY person_id),
g AS (SELECT p.unit_code,
        2026 - CAST(substr(b.birth, 1, 4) AS INT) - CASE WHEN '0630' < substr(b.birth, 5, 4) THEN 1 ELSE 0 END AS age
      FROM p LEFT JOIN b USING (person_id))
SELECT unit_code,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN '<30' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS band,
       CAST(count(*) AS BIGINT) AS people
FROM g GROUP BY ALL
