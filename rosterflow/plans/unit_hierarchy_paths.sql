-- Each unit's chain of parents (greatest reports_to of a code) to a root, an unknown code or a repeat.
WITH RECURSIVE p AS (SELECT unit_code, max(reports_to) AS parent FROM units GROUP BY unit_code),
walk(unit_code, top, path, done, broken) AS (
  SELECT unit_code, unit_code, [unit_code], false, false FROM p
  UNION ALL
  SELECT w.unit_code,
         CASE WHEN stop THEN w.top ELSE x.parent END,
         CASE WHEN stop THEN w.path ELSE list_prepend(x.parent, w.path) END,
         true AND stop,
         w.broken OR (NOT (x.parent IS NULL OR trim(x.parent) = '') AND stop)
  FROM walk w JOIN (
    SELECT p.unit_code AS node, p.parent,
           (p.parent IS NULL OR trim(p.parent) = '' OR p.parent NOT IN (SELECT unit_code FROM p)) AS end_here
    FROM p) x ON x.node = w.top,
  LATERAL (SELECT x.end_here OR list_contains(w.path, x.parent) AS stop)
  WHERE NOT w.done
)
SELECT unit_code, CAST(len(path) - 1 AS INTEGER) AS depth, path[1] AS root_code, path, broken
FROM walk WHERE done
