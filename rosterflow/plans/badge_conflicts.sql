-- People with several badges, and badges held by several people (IDs with a final x read as X).
WITH p AS (SELECT DISTINCT regexp_replace(person_id, 'x$', 'X') AS person_id, badge FROM badges)
SELECT 'person' AS kind, person_id AS subject, list_sort(list(badge)) AS "values"
FROM p GROUP BY person_id HAVING count(*) >= 2
UNION ALL
SELECT 'badge', badge, list_sort(list(person_id)) FROM p GROUP BY badge HAVING count(*) >= 2
