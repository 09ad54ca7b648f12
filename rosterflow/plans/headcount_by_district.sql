-- Monthly headcount per district and for the whole bureau (NULL district).
WITH cal AS (
  SELECT strftime(d, '%Y%m') AS month
  FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)
),
u AS (SELECT DISTINCT unit_name, unit_code FROM units),
a AS (
  SELECT ap.status, u.unit_code,
    CASE WHEN regexp_full_match(start_date, '\d{4}') THEN start_date || '01'
         WHEN regexp_full_match(start_date, '\d{6}|\d{8}') THEN start_date END AS s,
    CASE WHEN end_date IS NULL OR regexp_full_match(end_date, '\s*') THEN NULL
         WHEN regexp_full_match(end_date, '\d{4}') THEN end_date || '01'
         WHEN regexp_full_match(end_date, '\d{6}|\d{8}') THEN end_date END AS e,
    (end_date IS NULL OR regexp_full_match(end_date, '\s*')) AS end_blank
  FROM appointments ap JOIN u ON ap.unit_name = u.unit_name
),
v AS (SELECT * FROM a WHERE s IS NOT NULL AND (end_blank OR e IS NOT NULL)),
hc AS (SELECT c.month, v.unit_code, count(*) AS headcount FROM v, cal c
       WHERE (v.status = '在任' AND v.s < c.month || '31')
          OR (v.status = '已免' AND v.e IS NOT NULL AND v.s < c.month || '31' AND v.e > c.month || '31')
       GROUP BY ALL),
j AS (SELECT hc.*, d.district_label FROM hc LEFT JOIN (SELECT DISTINCT unit_code, district_label FROM units) d USING (unit_code))
SELECT month, district_label, CAST(sum(headcount) AS BIGINT) AS headcount, CAST(count(DISTINCT unit_code) AS BIGINT) AS units
FROM j GROUP BY month, district_label
UNION ALL
SELECT month, NULL, CAST(sum(headcount) AS BIGINT), CAST(count(DISTINCT unit_code) AS BIGINT) FROM j GROUP BY month
