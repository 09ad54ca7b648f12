-- Staffing report over the appointments table plus the A02 data lines of complete drops.
WITH req(file_name) AS (VALUES ('A01.csv'), ('A02.csv'), ('A05.csv'), ('A06.csv'), ('A08.csv'), ('A14.csv'),
                              ('A15.csv'), ('A30.csv'), ('A36.csv'), ('A99.csv'), ('B01.csv'), ('badges.csv')),
f AS (SELECT drop_id, file_name, min(arrived_at) AS first_at FROM drop_lines
      WHERE file_name IN (SELECT file_name FROM req) GROUP BY ALL),
c AS (SELECT drop_id FROM f GROUP BY drop_id HAVING count(*) = 12),
l AS (SELECT DISTINCT drop_id, line_no, line FROM drop_lines
      WHERE file_name = 'A02.csv' AND drop_id IN (SELECT drop_id FROM c)),
h AS (SELECT drop_id, min(regexp_replace(line, '^\x{FEFF}', '')) AS header FROM l WHERE line_no = 1 GROUP BY ALL),
x AS (SELECT string_split(l.line, ',') AS f FROM l LEFT JOIN h USING (drop_id)
      WHERE h.header IS NULL OR regexp_replace(l.line, '^\x{FEFF}', '') <> h.header),
appts AS (
  SELECT unit_name, start_date, status, end_date FROM appointments
  UNION ALL
  SELECT f[3], f[10], f[14], f[15] FROM x WHERE len(f) >= 19
),
cal AS (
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
  FROM appts ap JOIN u ON ap.unit_name = u.unit_name
),
v AS (SELECT * FROM a WHERE s IS NOT NULL AND (end_blank OR e IS NOT NULL)),
hc AS (
  SELECT c.month, v.unit_code, count(*) AS headcount FROM v, cal c
  WHERE (v.status = '在任' AND v.s < c.month || '31')
     OR (v.status = '已免' AND v.e IS NOT NULL AND v.s < c.month || '31' AND v.e > c.month || '31')
  GROUP BY ALL
),
arr AS (SELECT substr(s, 1, 6) AS month, unit_code, count(*) AS arrivals FROM v GROUP BY ALL),
dep AS (SELECT substr(e, 1, 6) AS month, unit_code, count(*) AS departures FROM v WHERE e IS NOT NULL GROUP BY ALL)
SELECT upper(sha1(hc.month || hc.unit_code)) AS row_key, hc.month, hc.unit_code, n.unit_short_name,
       CAST(hc.headcount AS BIGINT) AS headcount,
       CAST(coalesce(arr.arrivals, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(dep.departures, 0) AS BIGINT) AS departures
FROM hc
LEFT JOIN arr USING (month, unit_code)
LEFT JOIN dep USING (month, unit_code)
LEFT JOIN (SELECT DISTINCT unit_code, unit_short_name FROM units) n USING (unit_code)
