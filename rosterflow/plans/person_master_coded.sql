-- Person master without the pinyin initials column: codes, badge, photo path, key.
WITH b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
d AS (SELECT domain, label, code FROM code_dictionary),
x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(p.name, ''), '\s*') AND regexp_full_match(coalesce(p.person_id, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(p.name, '') || coalesce(p.person_id, ''))) END AS row_key,
         p.name, p.person_id, b.badge, sx.code AS sex_code, p.birth_date, og.code AS origin_code,
         bp.code AS birthplace_code, et.code AS ethnicity_code, he.code AS health_code, p.work_start_date,
         af.code AS affiliation_code, p.affiliation_date, st.code AS status_code, p.specialty, p.home_unit,
         '/res/j_header/' || p.person_id || '.jpg' AS photo_path, '2026/06/30 08:00:00' AS created_at
  FROM persons p
  JOIN d sx ON sx.domain = 'xb' AND p.sex_label = sx.label
  LEFT JOIN d og ON og.domain = 'xzdq' AND p.origin_label = og.label
  LEFT JOIN d bp ON bp.domain = 'xzdq' AND p.birthplace_label = bp.label
  LEFT JOIN d et ON et.domain = 'mz' AND p.ethnicity_label = et.label
  LEFT JOIN d he ON he.domain = 'p_jkzk' AND p.health_label = he.label
  LEFT JOIN d af ON af.domain = 'zzmm' AND p.affiliation_label = af.label
  LEFT JOIN d st ON st.domain = 'jy_ryzt' AND p.status_label = st.label
  LEFT JOIN b ON p.person_id = b.person_id
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, sex_code DESC NULLS LAST,
  birth_date DESC NULLS LAST, origin_code DESC NULLS LAST, birthplace_code DESC NULLS LAST,
  ethnicity_code DESC NULLS LAST, health_code DESC NULLS LAST, work_start_date DESC NULLS LAST,
  affiliation_code DESC NULLS LAST, affiliation_date DESC NULLS LAST, status_code DESC NULLS LAST,
  specialty DESC NULLS LAST, home_unit DESC NULLS LAST) = 1
