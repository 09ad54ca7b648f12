-- Appointments with a non-blank end in each calendar month per unit, any status.
WITH cal AS (
  SELECT strftime(d, '%Y%m') AS month
  FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)
),
u AS (SELECT DISTINCT unit_name, unit_code FROM units),
a AS (
  SELECT u.unit_code,
    CASE WHEN regexp_full_match(start_date, '\d{4}') THEN start_date || '01'
         WHEN regexp_full_match(start_date, '\d{6}|\d{8}') THEN start_date END AS s,
    CASE WHEN end_date IS NULL OR regexp_full_match(end_date, '\s*') THEN NULL
         WHEN regexp_full_match(end_date, '\d{4}') THEN end_date || '01'
         WHEN regexp_full_match(end_date, '\d{6}|\d{8}') THEN end_date END AS e,
    (end_date IS NULL OR regexp_full_match(end_date, '\s*')) AS end_blank
  FROM appointments ap JOIN u ON ap.unit_name = u.unit_name
)
SELECT substr(e, 1, 6) AS month, unit_code, CAST(count(*) AS BIGINT) AS departures
FROM a WHERE s IS NOT NULL AND e IS NOT NULL AND substr(e, 1, 6) IN (SELECT month FROM cal)
GROUP BY ALL
