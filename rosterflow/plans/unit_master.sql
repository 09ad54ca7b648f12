-- Conformed units: district recode, external code and sort order by exact unit code.
WITH x AS (
  SELECT CASE WHEN regexp_full_match(coalesce(u.unit_code, ''), '\s*') THEN NULL
              ELSE upper(sha1(coalesce(u.unit_code, ''))) END AS row_key,
         u.unit_name, u.unit_short_name, u.unit_code,
         CASE WHEN u.district_label = '云南昆明盘龙' THEN '530103' ELSE '' END AS district_code,
         c.external_code, c.sort_order,
         '2026/06/30 08:00:00' AS created_at, '2026/06/30 08:00:00' AS updated_at
  FROM (SELECT DISTINCT * FROM units) u LEFT JOIN unit_codes c ON u.unit_code = c.unit_code
)
SELECT * FROM x
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY
  unit_name DESC NULLS LAST, unit_short_name DESC NULLS LAST, unit_code DESC NULLS LAST,
  district_code DESC NULLS LAST, external_code DESC NULLS LAST, sort_order DESC NULLS LAST) = 1
