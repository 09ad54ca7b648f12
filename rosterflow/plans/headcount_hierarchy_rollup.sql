-- Monthly headcount of each unit summed over itself and every unit whose parent chain reaches it.
WITH RECURSIVE cal AS (
  SELECT strftime(d, '%Y%m') AS month
  FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)
),
p AS (SELECT unit_code, max(reports_to) AS parent FROM units GROUP BY unit_code),
walk(unit_code, top, path, done) AS (
  SELECT unit_code, unit_code, [unit_code], false FROM p
  UNION ALL
  SELECT w.unit_code, CASE WHEN stop THEN w.top ELSE x.parent END,
         CASE WHEN stop THEN w.path ELSE list_prepend(x.parent, w.path) END, stop
  FROM walk w JOIN (
    SELECT p.unit_code AS node, p.parent,
           (p.parent IS NULL OR trim(p.parent) = '' OR p.parent NOT IN (SELECT unit_code FROM p)) AS end_here
    FROM p) x ON x.node = w.top,
  LATERAL (SELECT x.end_here OR list_contains(w.path, x.parent) AS stop)
  WHERE NOT w.done
),
anc AS (SELECT DISTINCT unit_code, unnest(path) AS ancestor FROM walk WHERE done),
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
       GROUP BY ALL)
SELECT hc.month, anc.ancestor AS unit_code, CAST(sum(hc.headcount) AS BIGINT) AS total
FROM hc JOIN anc USING (unit_code) GROUP BY ALL HAVING sum(hc.headcount) > 0
