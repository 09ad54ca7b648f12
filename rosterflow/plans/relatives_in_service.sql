-- Declared relatives of serving staff who may serve too, and the units where both hold posts on 20260630.
WITH u AS (SELECT DISTINCT unit_name, unit_code FROM units),
a AS (
  SELECT person_id, unit_code, status, rpad(start_date, 8, '01') AS s,
         CASE WHEN NOT regexp_full_match(coalesce(end_date, ''), '\s*') THEN rpad(end_date, 8, '01') END AS e
  FROM appointments JOIN u USING (unit_name)
  WHERE regexp_full_match(start_date, '\d{4}|\d{6}|\d{8}')
    AND (regexp_full_match(coalesce(end_date, ''), '\s*') OR regexp_full_match(end_date, '\d{4}|\d{6}|\d{8}'))),
p AS (SELECT DISTINCT person_id, unit_code FROM a
      WHERE s <= '20260630' AND (status = '在任' OR (status = '已免' AND '20260630' < e))),
m AS (
  SELECT f.person_id, s.person_id AS relative_id, relation_label,
    CASE WHEN regexp_full_match(f.birth_date, '\d{4}|\d{6}|\d{8}') AND regexp_full_match(s.birth_date, '\d{4}|\d{6}|\d{8}')
         THEN starts_with(f.birth_date, s.birth_date) OR starts_with(s.birth_date, f.birth_date) END AS agree
  FROM family f JOIN persons s ON f.relative_name = s.name AND f.person_id <> s.person_id
  WHERE NOT regexp_full_match(s.name, '\s*')
    AND f.person_id IN (SELECT person_id FROM p) AND s.person_id IN (SELECT person_id FROM p)),
g AS (SELECT person_id, relative_id, relation_label, bool_or(coalesce(agree, false)) AS confirmed
      FROM m WHERE coalesce(agree, true) GROUP BY ALL)
SELECT g.*, coalesce((SELECT list(x.unit_code ORDER BY x.unit_code) FROM p x JOIN p y USING (unit_code)
                      WHERE x.person_id = g.person_id AND y.person_id = g.relative_id), []) AS shared_units
FROM g
