-- Qualifications from the A06 files of all drops: headers and short lines dropped, latest arrival wins.
WITH u AS (SELECT drop_id, line_no, min(arrived_at) AS arrived_at, arg_min(line, arrived_at) AS line
           FROM drop_lines WHERE file_name = 'A06.csv' GROUP BY ALL),
h AS (SELECT drop_id, min(regexp_replace(line, '^\x{FEFF}', '')) AS header FROM u WHERE line_no = 1 GROUP BY ALL),
x AS (SELECT u.*, string_split(u.line, ',') AS f FROM u LEFT JOIN h USING (drop_id)
      WHERE h.header IS NULL OR regexp_replace(u.line, '^\x{FEFF}', '') <> h.header),
y AS (SELECT f[1] AS name, f[2] AS person_id, f[3] AS qualification, f[4] AS category, f[5] AS obtained_date,
             f[6] AS route, f[7] AS assessor, arrived_at, line_no FROM x WHERE len(f) >= 7),
b AS (SELECT person_id, max(badge) AS badge FROM badges GROUP BY person_id),
z AS (
  SELECT CASE WHEN regexp_full_match(coalesce(y.person_id, ''), '\s*') AND regexp_full_match(coalesce(y.qualification, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(y.person_id, '') || coalesce(y.qualification, ''))) END AS row_key,
         y.name, y.person_id, b.badge, y.qualification, y.category, y.obtained_date, y.route, y.assessor,
         '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at, y.arrived_at, y.line_no
  FROM y LEFT JOIN b ON y.person_id = b.person_id
)
SELECT * EXCLUDE (arrived_at, line_no) FROM z
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY arrived_at DESC, line_no DESC,
  name DESC NULLS LAST, person_id DESC NULLS LAST, badge DESC NULLS LAST, qualification DESC NULLS LAST,
  category DESC NULLS LAST, obtained_date DESC NULLS LAST, route DESC NULLS LAST, assessor DESC NULLS LAST) = 1
