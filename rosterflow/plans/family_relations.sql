-- Conformed family members: relation and affiliation codes, keyed by person, relative and relation.
WITH b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
rel AS (SELECT label, code FROM code_dictionary WHERE domain = 'p_jtgx'),
aff AS (SELECT label, code FROM code_dictionary WHERE domain = 'zzmm'),
x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(f.person_id, ''), '\s*') AND regexp_full_match(coalesce(f.relative_name, ''), '\s*')
               AND regexp_full_match(coalesce(f.relation_label, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(f.person_id, '') || coalesce(f.relative_name, '') || coalesce(f.relation_label, ''))) END AS row_key,
         f.name, f.person_id, b.badge, f.relative_name, f.relation_label, rel.code AS relation_code,
         f.birth_date, aff.code AS affiliation_code, f.employer,
         '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM family f LEFT JOIN rel ON f.relation_label = rel.label LEFT JOIN aff ON f.affiliation_label = aff.label
  LEFT JOIN b ON f.person_id = b.person_id
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, relative_name DESC NULLS LAST,
  relation_label DESC NULLS LAST, relation_code DESC NULLS LAST, birth_date DESC NULLS LAST,
  affiliation_code DESC NULLS LAST, employer DESC NULLS LAST) = 1
