-- Conformed exits keyed by person and exit date.
WITH b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(e.person_id, ''), '\s*') AND regexp_full_match(coalesce(e.exit_date, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(e.person_id, '') || coalesce(e.exit_date, ''))) END AS row_key,
         e.name, e.person_id, b.badge, e.exit_type, e.exit_date, e.destination, e.approved_by,
         '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM exits e LEFT JOIN b ON e.person_id = b.person_id
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, exit_type DESC NULLS LAST,
  exit_date DESC NULLS LAST, destination DESC NULLS LAST, approved_by DESC NULLS LAST) = 1
