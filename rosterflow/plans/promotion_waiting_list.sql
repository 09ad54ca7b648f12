-- Waits in each serving person's rank, compared with all waits that ended; month number 24317 is 202606.
WITH grants AS (
  SELECT DISTINCT person_id, rank_label, CASE WHEN regexp_full_match(approved_date, '\d{4}(0[1-9]|1[0-2])(\d\d)?')
              THEN CAST(substr(approved_date, 1, 4) AS INT) * 12 + CAST(substr(approved_date, 5, 2) AS INT) - 1
            WHEN regexp_full_match(approved_date, '\d{4}') THEN CAST(approved_date AS INT) * 12 END AS m
  FROM ranks WHERE rank_label <> ''),
waits AS (
  SELECT *, lead(m) OVER (PARTITION BY person_id ORDER BY m, rank_label) - m AS wait
  FROM grants WHERE m <= 24317),
posts AS (
  SELECT person_id, status, rpad(start_date, 8, '01') AS s, nullif(rpad(trim(coalesce(end_date, '')), 8, '01'), '01010101') AS e
  FROM appointments SEMI JOIN units USING (unit_name)
  WHERE regexp_full_match(start_date, '\d{4}|\d{6}|\d{8}')
    AND regexp_full_match(coalesce(end_date, ''), '\s*|\d{4}|\d{6}|\d{8}')),
serving AS (
  SELECT DISTINCT person_id FROM posts WHERE s <= '20260630' AND (status = '在任' OR status = '已免' AND e > '20260630'))
SELECT w.person_id, w.rank_label, lpad(CAST(w.m // 12 AS VARCHAR), 4, '0') || lpad(CAST(w.m % 12 + 1 AS VARCHAR), 2, '0') AS since,
       (24317 - w.m)::INT AS waiting_months, count(o.wait) AS promotions,
       count(*) FILTER (o.wait < 24317 - w.m) / nullif(count(o.wait), 0) AS share_shorter
FROM waits w SEMI JOIN serving USING (person_id)
LEFT JOIN waits o ON o.rank_label = w.rank_label AND o.wait IS NOT NULL
WHERE w.wait IS NULL GROUP BY w.person_id, w.rank_label, w.m
