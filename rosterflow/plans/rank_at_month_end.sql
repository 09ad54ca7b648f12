-- Distinct people holding each rank at each calendar month-end (last day).
WITH cal AS (
  SELECT strftime(d, '%Y%m') AS month, strftime(last_day(d), '%Y%m%d') AS e
  FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(d)
),
r AS (
  SELECT person_id, rank_label,
    CASE WHEN regexp_full_match(approved_date, '\d{4}') THEN approved_date || '0101'
         WHEN regexp_full_match(approved_date, '\d{6}') THEN approved_date || '01'
         WHEN regexp_full_match(approved_date, '\d{8}') THEN approved_date END AS a8,
    CASE WHEN regexp_full_match(coalesce(end_date, ''), '\s*') THEN NULL
         WHEN regexp_full_match(end_date, '\d{4}') THEN end_date || '0101'
         WHEN regexp_full_match(end_date, '\d{6}') THEN end_date || '01'
         WHEN regexp_full_match(end_date, '\d{8}') THEN end_date END AS e8,
    regexp_full_match(coalesce(end_date, ''), '\s*') AS end_blank
  FROM ranks
)
SELECT c.month, r.rank_label, CAST(count(DISTINCT r.person_id) AS BIGINT) AS people
FROM r, cal c
WHERE r.a8 IS NOT NULL AND (r.end_blank OR r.e8 IS NOT NULL)
  AND r.a8 <= c.e AND (r.end_blank OR r.e8 > c.e)
GROUP BY ALL
