-- Every month of every post is laid out, and runs of months without a holder are found; month number 24317 is 202606.
WITH dated AS (
  SELECT unit_code, title, person_id, status, CASE WHEN regexp_full_match(start_date, '\d{8}') AND try_strptime(start_date, '%Y%m%d') IS NOT NULL OR regexp_full_match(start_date, '\d{4}(0[1-9]|1[0-2])')
              THEN CAST(substr(start_date, 1, 4) AS INT) * 12 + CAST(substr(start_date, 5, 2) AS INT) - 1
            WHEN regexp_full_match(start_date, '\d{4}') THEN CAST(start_date AS INT) * 12 END AS s,
         CASE WHEN regexp_full_match(end_date, '\d{8}') AND try_strptime(end_date, '%Y%m%d') IS NOT NULL OR regexp_full_match(end_date, '\d{4}(0[1-9]|1[0-2])')
              THEN CAST(substr(end_date, 1, 4) AS INT) * 12 + CAST(substr(end_date, 5, 2) AS INT) - 1
            WHEN regexp_full_match(end_date, '\d{4}') THEN CAST(end_date AS INT) * 12 END AS e
  FROM appointments JOIN (SELECT DISTINCT unit_name, unit_code FROM units) USING (unit_name) WHERE title <> ''),
terms AS (
  SELECT unit_code, title, person_id, s, CASE WHEN status = '在任' THEN 24317 WHEN status = '已免' THEN CASE WHEN e > 24317 THEN 24317 ELSE e END END AS e
  FROM dated),
months AS (SELECT DISTINCT unit_code, title, unnest(range(s, e + 1)) AS m FROM terms WHERE s <= e),
gaps AS (SELECT unit_code, title, m, lead(m) OVER (PARTITION BY unit_code, title ORDER BY m) AS n FROM months)
SELECT unit_code, title, lpad(CAST((m + 1) // 12 AS VARCHAR), 4, '0') || lpad(CAST((m + 1) % 12 + 1 AS VARCHAR), 2, '0') AS first_month,
       lpad(CAST((n - 1) // 12 AS VARCHAR), 4, '0') || lpad(CAST((n - 1) % 12 + 1 AS VARCHAR), 2, '0') AS last_month, (n - m - 1)::INT AS months,
       (SELECT list(DISTINCT person_id ORDER BY person_id) FROM terms t WHERE t.unit_code = g.unit_code AND t.title = g.title AND s <= e AND e = m) AS left_by,
       (SELECT list(DISTINCT person_id ORDER BY person_id) FROM terms t WHERE t.unit_code = g.unit_code AND t.title = g.title AND s <= e AND s = n) AS taken_over_by
FROM gaps g WHERE n > m + 1
