-- Yearly departures per unit against average month-end headcount, from the staffing report.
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
dep AS (SELECT substr(e, 1, 6) AS month, unit_code, count(*) AS departures FROM v WHERE e IS NOT NULL GROUP BY ALL),
r AS (SELECT hc.month, hc.unit_code, hc.headcount, coalesce(dep.departures, 0) AS departures
      FROM hc LEFT JOIN dep USING (month, unit_code))
SELECT unit_code, substr(month, 1, 4) AS year, CAST(sum(departures) AS BIGINT) AS departures,
       sum(headcount) / 12.0 AS avg_headcount,
       CASE WHEN sum(headcount) <> 0 THEN sum(departures) / (sum(headcount) / 12.0) END AS turnover
FROM r GROUP BY ALL
