-- Conformed appointments: unit by exact name, flags 1/2, greatest badge, row key, one row per key.
WITH b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
u AS (SELECT DISTINCT unit_name, unit_code, unit_short_name FROM units),
x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(a.person_id, ''), '\s*') AND regexp_full_match(coalesce(a.unit_name, ''), '\s*')
               AND regexp_full_match(coalesce(a.start_date, ''), '\s*') AND regexp_full_match(coalesce(a.end_date, ''), '\s*')
               AND regexp_full_match(coalesce(a.title, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(a.person_id, '') || coalesce(a.unit_name, '') || coalesce(a.start_date, '')
                              || coalesce(a.end_date, '') || coalesce(a.title, ''))) END AS row_key,
         a.name, b.badge, a.person_id, u.unit_code, u.unit_short_name,
         CASE WHEN a.is_leadership_member = '是' THEN '1' ELSE '2' END AS is_leadership_member,
         a.member_type, a.title,
         CASE WHEN a.is_leadership_post = '是' THEN '1' ELSE '2' END AS is_leadership_post,
         a.post_order, a.team_order, a.start_date, a.start_doc, a.selection_method,
         CASE WHEN a.is_exceptional = '是' THEN '1' ELSE '2' END AS is_exceptional,
         a.status, a.end_date, a.end_doc, a.change_reason, a.output_flag, a.primary_post,
         '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM appointments a LEFT JOIN u ON a.unit_name = u.unit_name LEFT JOIN b ON a.person_id = b.person_id
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  name DESC NULLS LAST, badge DESC NULLS LAST, person_id DESC NULLS LAST, unit_code DESC NULLS LAST,
  unit_short_name DESC NULLS LAST, is_leadership_member DESC NULLS LAST, member_type DESC NULLS LAST,
  title DESC NULLS LAST, is_leadership_post DESC NULLS LAST, post_order DESC NULLS LAST,
  team_order DESC NULLS LAST, start_date DESC NULLS LAST, start_doc DESC NULLS LAST,
  selection_method DESC NULLS LAST, is_exceptional DESC NULLS LAST, status DESC NULLS LAST,
  end_date DESC NULLS LAST, end_doc DESC NULLS LAST, change_reason DESC NULLS LAST,
  output_flag DESC NULLS LAST, primary_post DESC NULLS LAST) = 1
