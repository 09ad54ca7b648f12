-- For each person row of a complete drop (conformed like the person master, last line per key),
-- whether its key is new and which compared columns differ from the person master.
WITH req(file_name) AS (VALUES ('A01.csv'), ('A02.csv'), ('A05.csv'), ('A06.csv'), ('A08.csv'), ('A14.csv'),
                              ('A15.csv'), ('A30.csv'), ('A36.csv'), ('A99.csv'), ('B01.csv'), ('badges.csv')),
fa AS (SELECT drop_id, file_name, min(arrived_at) AS first_at FROM drop_lines
       WHERE file_name IN (SELECT file_name FROM req) GROUP BY ALL),
c AS (SELECT drop_id FROM fa GROUP BY drop_id HAVING count(*) = 12),
u AS (SELECT drop_id, line_no, arg_min(line, arrived_at) AS line FROM drop_lines
      WHERE file_name = 'A01.csv' AND drop_id IN (SELECT drop_id FROM c) GROUP BY ALL),
h AS (SELECT drop_id, min(regexp_replace(line, '^\x{FEFF}', '')) AS header FROM u WHERE line_no = 1 GROUP BY ALL),
x AS (SELECT u.drop_id, u.line_no, string_split(u.line, ',') AS f FROM u LEFT JOIN h USING (drop_id)
      WHERE h.header IS NULL OR regexp_replace(u.line, '^\x{FEFF}', '') <> h.header),
dp AS (SELECT drop_id, line_no, f[1] AS name, f[2] AS person_id, f[3] AS sex_label, f[4] AS birth_date,
              f[5] AS origin_label, f[6] AS birthplace_label, f[8] AS ethnicity_label, f[9] AS health_label,
              f[10] AS work_start_date, f[12] AS affiliation_label, f[13] AS affiliation_date,
              f[17] AS status_label, f[19] AS specialty, f[21] AS home_unit
       FROM x WHERE len(f) >= 29),
b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
d AS (SELECT domain, label, code FROM code_dictionary),
dc AS (
  SELECT p.drop_id, p.line_no,
         CASE WHEN regexp_full_match(coalesce(p.name, ''), '\s*') AND regexp_full_match(coalesce(p.person_id, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(p.name, '') || coalesce(p.person_id, ''))) END AS row_key,
         b.badge, sx.code AS sex_code, p.birth_date, og.code AS origin_code, bp.code AS birthplace_code,
         et.code AS ethnicity_code, he.code AS health_code, p.work_start_date, af.code AS affiliation_code,
         p.affiliation_date, st.code AS status_code, p.specialty, p.home_unit
  FROM dp p
  JOIN d sx ON sx.domain = 'xb' AND p.sex_label = sx.label
  LEFT JOIN d og ON og.domain = 'xzdq' AND p.origin_label = og.label
  LEFT JOIN d bp ON bp.domain = 'xzdq' AND p.birthplace_label = bp.label
  LEFT JOIN d et ON et.domain = 'mz' AND p.ethnicity_label = et.label
  LEFT JOIN d he ON he.domain = 'p_jkzk' AND p.health_label = he.label
  LEFT JOIN d af ON af.domain = 'zzmm' AND p.affiliation_label = af.label
  LEFT JOIN d st ON st.domain = 'jy_ryzt' AND p.status_label = st.label
  LEFT JOIN b ON p.person_id = b.person_id
  QUALIFY row_number() OVER (PARTITION BY p.drop_id, row_key ORDER BY p.line_no DESC) = 1
),
mx AS (
  SELECT CASE WHEN regexp_full_match(coalesce(p.name, ''), '\s*') AND regexp_full_match(coalesce(p.person_id, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(p.name, '') || coalesce(p.person_id, ''))) END AS row_key,
         p.name, p.person_id, b.badge, sx.code AS sex_code, p.birth_date, og.code AS origin_code,
         bp.code AS birthplace_code, et.code AS ethnicity_code, he.code AS health_code, p.work_start_date,
         af.code AS affiliation_code, p.affiliation_date, st.code AS status_code, p.specialty, p.home_unit
  FROM persons p
  JOIN d sx ON sx.domain = 'xb' AND p.sex_label = sx.label
  LEFT JOIN d og ON og.domain = 'xzdq' AND p.origin_label = og.label
  LEFT JOIN d bp ON bp.domain = 'xzdq' AND p.birthplace_label = bp.label
  LEFT JOIN d et ON et.domain = 'mz' AND p.ethnicity_label = et.label
  LEFT JOIN d he ON he.domain = 'p_jkzk' AND p.health_label = he.label
  LEFT JOIN d af ON af.domain = 'zzmm' AND p.affiliation_label = af.label
  LEFT JOIN d st ON st.domain = 'jy_ryzt' AND p.status_label = st.label
  LEFT JOIN b ON p.person_id = b.person_id
),
m AS (SELECT * FROM mx
      QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
        name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, sex_code DESC NULLS LAST,
        birth_date DESC NULLS LAST, origin_code DESC NULLS LAST, birthplace_code DESC NULLS LAST,
        ethnicity_code DESC NULLS LAST, health_code DESC NULLS LAST, work_start_date DESC NULLS LAST,
        affiliation_code DESC NULLS LAST, affiliation_date DESC NULLS LAST, status_code DESC NULLS LAST,
        specialty DESC NULLS LAST, home_unit DESC NULLS LAST) = 1)
SELECT dc.drop_id, dc.row_key, m.row_key IS NULL AS is_new,
  CASE WHEN m.row_key IS NULL THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN dc.badge IS DISTINCT FROM m.badge THEN 'badge' END,
    CASE WHEN dc.sex_code IS DISTINCT FROM m.sex_code THEN 'sex_code' END,
    CASE WHEN dc.birth_date IS DISTINCT FROM m.birth_date THEN 'birth_date' END,
    CASE WHEN dc.origin_code IS DISTINCT FROM m.origin_code THEN 'origin_code' END,
    CASE WHEN dc.birthplace_code IS DISTINCT FROM m.birthplace_code THEN 'birthplace_code' END,
    CASE WHEN dc.ethnicity_code IS DISTINCT FROM m.ethnicity_code THEN 'ethnicity_code' END,
    CASE WHEN dc.health_code IS DISTINCT FROM m.health_code THEN 'health_code' END,
    CASE WHEN dc.work_start_date IS DISTINCT FROM m.work_start_date THEN 'work_start_date' END,
    CASE WHEN dc.affiliation_code IS DISTINCT FROM m.affiliation_code THEN 'affiliation_code' END,
    CASE WHEN dc.affiliation_date IS DISTINCT FROM m.affiliation_date THEN 'affiliation_date' END,
    CASE WHEN dc.status_code IS DISTINCT FROM m.status_code THEN 'status_code' END,
    CASE WHEN dc.specialty IS DISTINCT FROM m.specialty THEN 'specialty' END,
    CASE WHEN dc.home_unit IS DISTINCT FROM m.home_unit THEN 'home_unit' END], lambda v: v IS NOT NULL) END AS changed
FROM dc LEFT JOIN m ON dc.row_key = m.row_key
