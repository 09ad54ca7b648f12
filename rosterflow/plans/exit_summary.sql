-- Distinct people leaving per year and exit type.
SELECT CASE WHEN regexp_full_match(substr(exit_date, 1, 4), '\d{4}') THEN substr(exit_date, 1, 4) ELSE 'unknown' END AS year,
       exit_type, CAST(count(DISTINCT person_id) AS BIGINT) AS people
FROM exits GROUP BY ALL
