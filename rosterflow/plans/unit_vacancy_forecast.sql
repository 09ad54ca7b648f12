-- Months until the headcount of 202606 reaches the quota at the net arrivals of 202507 to 202606.
WITH u AS (SELECT DISTINCT unit_name, unit_code FROM units),
a AS (
  SELECT u.unit_code, status,
    CASE WHEN length(start_date) = 4 THEN start_date || '01' ELSE start_date END AS s,
    CASE WHEN regexp_full_match(coalesce(end_date, ''), '\s*') THEN NULL
         WHEN length(end_date) = 4 THEN end_date || '01' ELSE end_date END AS e
  FROM appointments JOIN u USING (unit_name)
  WHERE regexp_full_match(start_date, '\d{4}|\d{6}|\d{8}')
    AND (regexp_full_match(coalesce(end_date, ''), '\s*') OR regexp_full_match(end_date, '\d{4}|\d{6}|\d{8}'))),
m AS (
  SELECT unit_code,
    count(*) FILTER ((status = '在任' AND s < '20260631') OR (status = '已免' AND s < '20260631' AND '20260631' < e)) AS headcount,
    count(*) FILTER (regexp_full_match(substr(s, 5, 2), '0[1-9]|1[0-2]') AND substr(s, 1, 6) BETWEEN '202507' AND '202606')
    - count(*) FILTER (regexp_full_match(substr(e, 5, 2), '0[1-9]|1[0-2]') AND substr(e, 1, 6) BETWEEN '202507' AND '202606')
      AS net_arrivals
  FROM a GROUP BY unit_code),
q AS (
  SELECT unit_code, coalesce(headcount, 0) AS headcount,
    TRY_CAST(regexp_replace(admin_quota, '人$', '') AS BIGINT) + TRY_CAST(regexp_replace(service_quota, '人$', '') AS BIGINT) AS quota,
    coalesce(net_arrivals, 0) AS net_arrivals
  FROM (SELECT DISTINCT unit_code, admin_quota, service_quota FROM units) LEFT JOIN m USING (unit_code))
SELECT *, CASE WHEN quota = headcount THEN 0
  ELSE (SELECT min(k) FROM range(0, 200000) t(k)
        WHERE (net_arrivals > 0 AND headcount < quota AND 12 * headcount + k * net_arrivals >= 12 * quota)
           OR (net_arrivals < 0 AND headcount > quota AND 12 * headcount + k * net_arrivals <= 12 * quota)) END AS months_to_quota
FROM q
