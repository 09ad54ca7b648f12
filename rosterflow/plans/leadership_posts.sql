-- Serving leadership posts per unit against head plus deputy quota.
WITH u AS (SELECT DISTINCT * FROM units),
l AS (SELECT DISTINCT * FROM appointments WHERE status = '在任' AND is_leadership_post = '是'),
c AS (SELECT u.unit_code, count(*) AS leaders FROM l JOIN u ON l.unit_name = u.unit_name GROUP BY u.unit_code),
q AS (SELECT unit_code,
        CASE WHEN regexp_full_match(regexp_replace(head_quota, '人$', ''), '\d+') THEN CAST(regexp_replace(head_quota, '人$', '') AS BIGINT) END
      + CASE WHEN regexp_full_match(regexp_replace(deputy_quota, '人$', ''), '\d+') THEN CAST(regexp_replace(deputy_quota, '人$', '') AS BIGINT) END AS quota
      FROM u)
SELECT q.unit_code, CAST(coalesce(c.leaders, 0) AS BIGINT) AS leaders, q.quota,
       CASE WHEN q.quota IS NOT NULL THEN coalesce(c.leaders, 0) > q.quota END AS over
FROM q LEFT JOIN c USING (unit_code)
