-- Conformed rank grants: rank code by exact label in domain jy_zwjb, greatest badge, one row per key.
WITH b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
d AS (SELECT label, code FROM code_dictionary WHERE domain = 'jy_zwjb'),
x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(r.person_id, ''), '\s*') AND regexp_full_match(coalesce(r.rank_label, ''), '\s*')
               AND regexp_full_match(coalesce(r.approved_date, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(r.person_id, '') || coalesce(r.rank_label, '') || coalesce(r.approved_date, ''))) END AS row_key,
         r.name, r.person_id, b.badge, r.rank_label, d.code AS rank_code, r.approved_date, r.approval_doc,
         r.end_date, r.status, '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM ranks r LEFT JOIN d ON r.rank_label = d.label LEFT JOIN b ON r.person_id = b.person_id
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, rank_label DESC NULLS LAST,
  rank_code DESC NULLS LAST, approved_date DESC NULLS LAST, approval_doc DESC NULLS LAST,
  end_date DESC NULLS LAST, status DESC NULLS LAST) = 1
