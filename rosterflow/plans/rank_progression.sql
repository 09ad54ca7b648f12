-- Average whole months in each rank before the person's next grant.
WITH d AS (
  SELECT DISTINCT person_id, rank_label, approved_date,
    CASE WHEN regexp_full_match(approved_date, '\d{4}') THEN approved_date || '0101'
         WHEN regexp_full_match(approved_date, '\d{6}') THEN approved_date || '01'
         WHEN regexp_full_match(approved_date, '\d{8}') THEN approved_date END AS d8
  FROM ranks
),
s AS (SELECT rank_label, CAST(substr(d8, 1, 4) AS INT) * 12 + CAST(substr(d8, 5, 2) AS INT) AS m,
        lead(CAST(substr(d8, 1, 4) AS INT) * 12 + CAST(substr(d8, 5, 2) AS INT))
          OVER (PARTITION BY person_id ORDER BY d8, rank_label NULLS FIRST) AS next_m
      FROM d WHERE d8 IS NOT NULL)
SELECT rank_label, CAST(count(*) AS BIGINT) AS steps, avg(next_m - m) AS mean_months
FROM s WHERE next_m IS NOT NULL GROUP BY rank_label
