-- Moves between units: consecutive distinct appointments of a person in different units, by year.
WITH u AS (SELECT DISTINCT unit_name, unit_code FROM units),
a AS (
  SELECT DISTINCT ap.*, u.unit_code,
    CASE WHEN regexp_full_match(start_date, '\d{4}') THEN start_date || '0101'
         WHEN regexp_full_match(start_date, '\d{6}') THEN start_date || '01'
         WHEN regexp_full_match(start_date, '\d{8}') THEN start_date END AS s
  FROM appointments ap JOIN u ON ap.unit_name = u.unit_name
  WHERE regexp_full_match(coalesce(end_date, ''), '\s*') OR regexp_full_match(end_date, '\d{4}|\d{6}|\d{8}')
),
o AS (SELECT person_id, unit_code, s,
        lag(unit_code) OVER (PARTITION BY person_id ORDER BY s, unit_code, title NULLS FIRST) AS from_unit
      FROM a WHERE s IS NOT NULL)
SELECT substr(s, 1, 4) AS year, from_unit, unit_code AS to_unit, CAST(count(*) AS BIGINT) AS moves
FROM o WHERE from_unit IS NOT NULL AND from_unit <> unit_code GROUP BY ALL
