-- Conformed education records keyed by person, level code, enrolment date and school.
WITH b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(e.person_id, ''), '\s*') AND regexp_full_match(coalesce(e.level_code, ''), '\s*')
               AND regexp_full_match(coalesce(e.enrolled_date, ''), '\s*') AND regexp_full_match(coalesce(e.school, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(e.person_id, '') || coalesce(e.level_code, '') || coalesce(e.enrolled_date, '')
                              || coalesce(e.school, ''))) END AS row_key,
         e.name, e.person_id, b.badge, e.level, e.enrolled_date, e.graduated_date, e.study_length, e.school,
         e.major, e.major_category, e.degree_name, e.degree, e.degree_date,
         '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM education e LEFT JOIN b ON e.person_id = b.person_id
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, level DESC NULLS LAST,
  enrolled_date DESC NULLS LAST, graduated_date DESC NULLS LAST, study_length DESC NULLS LAST,
  school DESC NULLS LAST, major DESC NULLS LAST, major_category DESC NULLS LAST,
  degree_name DESC NULLS LAST, degree DESC NULLS LAST, degree_date DESC NULLS LAST) = 1
