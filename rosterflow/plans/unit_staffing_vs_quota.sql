-- Posts held on 20260630 per unit against administrative plus service quota.
WITH u AS (SELECT DISTINCT * FROM units),
a AS (
  SELECT u.unit_code, ap.status,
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
h AS (SELECT unit_code, count(*) AS held FROM a
      WHERE s IS NOT NULL AND (end_blank OR e IS NOT NULL)
        AND ((status = '在任' AND s <= '20260630') OR (status = '已免' AND s <= '20260630' AND e IS NOT NULL AND '20260630' < e))
      GROUP BY unit_code),
q AS (SELECT unit_code, unit_short_name,
        CASE WHEN regexp_full_match(regexp_replace(admin_quota, '人$', ''), '\d+') THEN CAST(regexp_replace(admin_quota, '人$', '') AS BIGINT) END
      + CASE WHEN regexp_full_match(regexp_replace(service_quota, '人$', ''), '\d+') THEN CAST(regexp_replace(service_quota, '人$', '') AS BIGINT) END AS quota
      FROM u)
SELECT q.unit_code, q.unit_short_name, CAST(coalesce(h.held, 0) AS BIGINT) AS held, q.quota,
       q.quota - coalesce(h.held, 0) AS gap
FROM q LEFT JOIN h USING (unit_code)
