-- Months from starting work to each rank: smallest latency covering half and nine tenths of the grants.
WITH s AS (
  SELECT person_id, min(m) AS start FROM (
    SELECT person_id, CASE
      WHEN regexp_full_match(work_start_date, '\d{4}(0[1-9]|1[0-2])(\d\d)?')
        THEN CAST(substr(work_start_date, 1, 4) AS INT) * 12 + CAST(substr(work_start_date, 5, 2) AS INT)
      WHEN regexp_full_match(work_start_date, '\d{4}') THEN CAST(work_start_date AS INT) * 12 + 1 END AS m
    FROM persons) GROUP BY person_id HAVING min(m) IS NOT NULL),
g AS (
  SELECT DISTINCT person_id, rank_label, CASE
      WHEN regexp_full_match(approved_date, '\d{4}(0[1-9]|1[0-2])(\d\d)?')
        THEN CAST(substr(approved_date, 1, 4) AS INT) * 12 + CAST(substr(approved_date, 5, 2) AS INT)
      WHEN regexp_full_match(approved_date, '\d{4}') THEN CAST(approved_date AS INT) * 12 + 1 END AS m
  FROM ranks),
l AS (
  SELECT lpad(CAST((start - 1) // 12 AS VARCHAR), 4, '0') AS cohort_year, rank_label, m - start AS latency
  FROM g JOIN s USING (person_id) WHERE m IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY cohort_year, rank_label ORDER BY latency) AS place,
         count(*) OVER (PARTITION BY cohort_year, rank_label) AS n FROM l)
SELECT cohort_year, rank_label, count(*) AS grants,
       min(latency) FILTER (2 * place >= n) AS median_months, min(latency) FILTER (10 * place >= 9 * n) AS p90_months
FROM o GROUP BY cohort_year, rank_label
