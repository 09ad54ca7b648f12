-- Highest education level (smallest non-blank level code) of people holding posts on 20260630, per unit.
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
best AS (SELECT person_id, level FROM education
         WHERE NOT regexp_full_match(coalesce(level_code, ''), '\s*')
         QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY level_code, level NULLS FIRST) = 1)
SELECT p.unit_code, CASE WHEN best.person_id IS NULL THEN 'unknown' ELSE best.level END AS level,
       CAST(count(*) AS BIGINT) AS people
FROM p LEFT JOIN best USING (person_id) GROUP BY ALL
