-- Tenure in days of ended posts with two real 8-digit dates, per unit.
WITH u AS (SELECT DISTINCT unit_name, unit_code FROM units),
t AS (
  SELECT u.unit_code, date_diff('day', try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d')) AS tenure
  FROM appointments ap JOIN u ON ap.unit_name = u.unit_name
  WHERE status = '已免' AND regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')
    AND try_strptime(start_date, '%Y%m%d') IS NOT NULL AND try_strptime(end_date, '%Y%m%d') IS NOT NULL
)
SELECT unit_code, CAST(count(*) AS BIGINT) AS posts, avg(tenure) AS mean_days,
       CAST(min(tenure) AS INTEGER) AS min_days, CAST(max(tenure) AS INTEGER) AS max_days
FROM t WHERE tenure >= 0 GROUP BY unit_code
