-- The five most frequent titles per unit with exact counts (ties: title ascending, NULL last).
WITH u AS (SELECT DISTINCT unit_name, unit_code FROM units),
c AS (SELECT u.unit_code, a.title, count(*) AS rows
      FROM appointments a JOIN u ON a.unit_name = u.unit_name GROUP BY ALL)
SELECT unit_code, title, CAST(rows AS BIGINT) AS rows FROM c
QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY rows DESC, title ASC NULLS LAST) <= 5
