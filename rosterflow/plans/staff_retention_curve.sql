-- Kaplan-Meier estimate per year of starting work; month number 24317 is 202606.
WITH started AS (
  SELECT person_id, min(CASE WHEN regexp_full_match(work_start_date, '\d{4}(0[1-9]|1[0-2])(\d\d)?')
              THEN CAST(substr(work_start_date, 1, 4) AS INT) * 12 + CAST(substr(work_start_date, 5, 2) AS INT) - 1
            WHEN regexp_full_match(work_start_date, '\d{4}') THEN CAST(work_start_date AS INT) * 12 END) AS s
  FROM persons GROUP BY person_id),
gone AS (
  SELECT person_id, min(CASE WHEN regexp_full_match(exit_date, '\d{4}(0[1-9]|1[0-2])(\d\d)?')
              THEN CAST(substr(exit_date, 1, 4) AS INT) * 12 + CAST(substr(exit_date, 5, 2) AS INT) - 1
            WHEN regexp_full_match(exit_date, '\d{4}') THEN CAST(exit_date AS INT) * 12 END) AS e
  FROM exits GROUP BY person_id),
times AS (
  SELECT lpad(CAST(s // 12 AS VARCHAR), 4, '0') AS cohort_year, least(coalesce(e, 24317), 24317) - s AS months,
         coalesce(e <= 24317, false) AS leaves
  FROM started LEFT JOIN gone USING (person_id)
  WHERE s IS NOT NULL AND (e IS NOT NULL OR person_id NOT IN (SELECT person_id FROM exits))),
steps AS (
  SELECT t.cohort_year, t.months, count(*) FILTER (t.leaves) AS leavers,
         (SELECT count(*) FROM times o WHERE o.cohort_year = t.cohort_year AND o.months >= t.months) AS at_risk
  FROM times t WHERE t.months >= 0 GROUP BY t.cohort_year, t.months HAVING count(*) FILTER (t.leaves) > 0)
SELECT cohort_year, months::INT AS months, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY cohort_year ORDER BY months) AS staying
FROM steps
