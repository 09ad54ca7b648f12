-- Gaps in whole months between one career entry's end and the next entry's start (all persons).
WITH e AS (SELECT person_id,
             unnest(string_split(regexp_replace(coalesce(career_text, ''), '\|+$', ''), '|')) AS entry FROM persons),
x AS (SELECT person_id, translate(entry, '（）', '') AS t FROM e),
y AS (SELECT *, strpos(t, '  ') AS cut, string_split(substr(t, 1, strpos(t, '  ') - 1), '--') AS parts,
             nullif(regexp_extract(t, '(\d{4}.\d{2})-+(\d{4}.\d{2})', 1), '') AS rs,
             nullif(regexp_extract(t, '(\d{4}.\d{2})-+(\d{4}.\d{2})', 2), '') AS re
      FROM x),
z AS (SELECT DISTINCT person_id,
        CASE WHEN cut > 0 THEN parts[1] ELSE rs END AS start,
        CASE WHEN cut > 0 THEN (CASE WHEN len(parts) < 2 THEN NULL WHEN parts[2] = '' THEN '至今' ELSE parts[2] END)
             ELSE re END AS "end"
      FROM y),
d AS (SELECT * FROM z WHERE start IS NOT NULL AND start <> '' AND "end" IS NOT NULL
        AND regexp_full_match(start, '\d{4}\.\d{2}')),
o AS (SELECT person_id, start, "end",
        CASE WHEN regexp_full_match("end", '\d{4}\.\d{2}') THEN 0 ELSE 1 END AS bad_end,
        coalesce(sum(CASE WHEN regexp_full_match("end", '\d{4}\.\d{2}') THEN 0 ELSE 1 END)
                 OVER (PARTITION BY person_id ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
          AS broken_before,
        lead(start) OVER (PARTITION BY person_id ORDER BY start, "end") AS next_start
      FROM d)
SELECT person_id, "end" AS gap_from, next_start AS gap_to,
       CAST(CAST(substr(next_start, 1, 4) AS INT) * 12 + CAST(substr(next_start, 6, 2) AS INT)
            - CAST(substr("end", 1, 4) AS INT) * 12 - CAST(substr("end", 6, 2) AS INT) AS INTEGER) AS months
FROM o
WHERE bad_end = 0 AND broken_before = 0 AND next_start IS NOT NULL
  AND CAST(substr(next_start, 1, 4) AS INT) * 12 + CAST(substr(next_start, 6, 2) AS INT)
      - CAST(substr("end", 1, 4) AS INT) * 12 - CAST(substr("end", 6, 2) AS INT) > 0
