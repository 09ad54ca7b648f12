-- History rows and distinct IDs without an exact match in persons, per table.
WITH k AS (SELECT DISTINCT person_id FROM persons),
o AS (
  SELECT 'appointments' AS source, person_id FROM appointments WHERE person_id NOT IN (SELECT person_id FROM k)
  UNION ALL SELECT 'ranks', person_id FROM ranks WHERE person_id NOT IN (SELECT person_id FROM k)
  UNION ALL SELECT 'education', person_id FROM education WHERE person_id NOT IN (SELECT person_id FROM k)
  UNION ALL SELECT 'awards', person_id FROM awards WHERE person_id NOT IN (SELECT person_id FROM k)
  UNION ALL SELECT 'exits', person_id FROM exits WHERE person_id NOT IN (SELECT person_id FROM k)
  UNION ALL SELECT 'family', person_id FROM family WHERE person_id NOT IN (SELECT person_id FROM k)
  UNION ALL SELECT 'badges', person_id FROM badges WHERE person_id NOT IN (SELECT person_id FROM k)
),
s(source) AS (VALUES ('appointments'), ('ranks'), ('education'), ('awards'), ('exits'), ('family'), ('badges'))
SELECT s.source, CAST(count(o.person_id) AS BIGINT) AS rows, CAST(count(DISTINCT o.person_id) AS BIGINT) AS people
FROM s LEFT JOIN o USING (source) GROUP BY s.source
