-- Distinct award rows per year and category: rows, distinct people, revoked rows.
WITH d AS (SELECT DISTINCT * FROM awards)
SELECT CASE WHEN regexp_full_match(substr(approved_date, 1, 4), '\d{4}') THEN substr(approved_date, 1, 4) ELSE 'unknown' END AS year,
       category, CAST(count(*) AS BIGINT) AS awards, CAST(count(DISTINCT person_id) AS BIGINT) AS people,
       CAST(sum(CASE WHEN regexp_full_match(coalesce(revoked_date, ''), '\s*') THEN 0 ELSE 1 END) AS BIGINT) AS revoked
FROM d GROUP BY ALL
