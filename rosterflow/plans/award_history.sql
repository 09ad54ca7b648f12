-- Conformed awards and sanctions keyed by person and approval date.
WITH b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(a.person_id, ''), '\s*') AND regexp_full_match(coalesce(a.approved_date, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(a.person_id, '') || coalesce(a.approved_date, ''))) END AS row_key,
         a.name, a.person_id, b.badge, a.award, a.category, a.approved_date, a.authority, a.authority_level,
         a.revoked_date, '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM awards a LEFT JOIN b ON a.person_id = b.person_id
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, award DESC NULLS LAST,
  category DESC NULLS LAST, approved_date DESC NULLS LAST, authority DESC NULLS LAST,
  authority_level DESC NULLS LAST, revoked_date DESC NULLS LAST) = 1
