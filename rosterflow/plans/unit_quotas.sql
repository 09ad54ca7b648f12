-- Each unit's five quotas as text, keyed by unit code.
WITH x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(unit_code, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(unit_code, ''))) END AS row_key,
         unit_code, admin_quota, service_quota, section_leader_quota, head_quota, deputy_quota,
         '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM (SELECT DISTINCT * FROM units)
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  unit_code DESC NULLS LAST, admin_quota DESC NULLS LAST, service_quota DESC NULLS LAST,
  section_leader_quota DESC NULLS LAST, head_quota DESC NULLS LAST, deputy_quota DESC NULLS LAST) = 1
