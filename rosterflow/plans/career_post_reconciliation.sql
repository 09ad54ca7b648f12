-- Months in post up to 202606 that no career entry covers; every month is a row here.
WITH e AS (SELECT person_id, translate(unnest(string_split(coalesce(career_text, ''), '|')), '（）', '') AS t FROM persons),
y AS (SELECT person_id, t, strpos(t, '  ') AS cut, string_split(substr(t, 1, strpos(t, '  ') - 1), '--') AS parts FROM e),
z AS (
  SELECT DISTINCT person_id,
    CASE WHEN cut > 0 THEN parts[1] ELSE regexp_extract(t, '(\d{4}.\d{2})-+(\d{4}.\d{2})', 1) END AS s,
    CASE WHEN cut = 0 THEN regexp_extract(t, '(\d{4}.\d{2})-+(\d{4}.\d{2})', 2)
         WHEN parts[2] IN ('', '至今') THEN '2026.06' ELSE parts[2] END AS f
  FROM y),
c AS (
  SELECT DISTINCT person_id, unnest(range(CAST(s[1:4] AS INT) * 12 + CAST(s[6:7] AS INT),
                                          CAST(f[1:4] AS INT) * 12 + CAST(f[6:7] AS INT) + 1)) AS m
  FROM z WHERE regexp_full_match(s, '\d{4}\.(0[1-9]|1[0-2])') AND regexp_full_match(f, '\d{4}\.(0[1-9]|1[0-2])')),
k AS (
  SELECT DISTINCT person_id, status,
    CASE WHEN regexp_full_match(start_date, '\d{4}') THEN start_date || '01'
         WHEN regexp_full_match(start_date, '\d{4}(0[1-9]|1[0-2])')
           OR (regexp_full_match(start_date, '\d{8}') AND try_strptime(start_date, '%Y%m%d') IS NOT NULL) THEN start_date[1:6] END AS s,
    CASE WHEN status = '在任' THEN '202606' WHEN regexp_full_match(end_date, '\d{4}') THEN end_date || '01'
         WHEN regexp_full_match(end_date, '\d{4}(0[1-9]|1[0-2])')
           OR (regexp_full_match(end_date, '\d{8}') AND try_strptime(end_date, '%Y%m%d') IS NOT NULL) THEN end_date[1:6] END AS f
  FROM appointments WHERE status IN ('在任', '已免') AND person_id IN (SELECT person_id FROM persons)),
p AS (
  SELECT DISTINCT person_id, unnest(range(CAST(s[1:4] AS INT) * 12 + CAST(s[5:6] AS INT),
                                          least(CAST(f[1:4] AS INT) * 12 + CAST(f[5:6] AS INT), 2026 * 12 + 6) + 1)) AS m
  FROM k WHERE s IS NOT NULL AND f IS NOT NULL)
SELECT p.person_id, count(*) AS post_months, count(*) FILTER (c.m IS NULL) AS unexplained_months,
  CAST(min((p.m - 1) // 12 * 100 + (p.m - 1) % 12 + 1) FILTER (c.m IS NULL) AS VARCHAR) AS first_unexplained
FROM p LEFT JOIN c ON p.person_id = c.person_id AND p.m = c.m GROUP BY p.person_id
