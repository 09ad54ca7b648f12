-- One row per appointment and calendar month-end at which it is held (plain cross join).
WITH cal AS (
  SELECT strftime(d, '%Y%m') AS month
  FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)
),
u AS (SELECT DISTINCT unit_name, unit_code FROM units),
a AS (
  SELECT ap.person_id, u.unit_code, ap.title, ap.start_date, ap.end_date, ap.status,
    CASE WHEN regexp_full_match(start_date, '\d{4}') THEN start_date || '01'
         WHEN regexp_full_match(start_date, '\d{6}|\d{8}') THEN start_date END AS s,
    CASE WHEN end_date IS NULL OR regexp_full_match(end_date, '\s*') THEN NULL
         WHEN regexp_full_match(end_date, '\d{4}') THEN end_date || '01'
         WHEN regexp_full_match(end_date, '\d{6}|\d{8}') THEN end_date END AS e,
    (end_date IS NULL OR regexp_full_match(end_date, '\s*')) AS end_blank
  FROM appointments ap JOIN u ON ap.unit_name = u.unit_name
),
v AS (SELECT * FROM a WHERE s IS NOT NULL AND (end_blank OR e IS NOT NULL))
SELECT v.person_id, v.unit_code, v.title, v.start_date, v.end_date, v.status, c.month
FROM v, cal c
WHERE (v.status = '在任' AND v.s < c.month || '31')
   OR (v.status = '已免' AND v.e IS NOT NULL AND v.s < c.month || '31' AND v.e > c.month || '31')
