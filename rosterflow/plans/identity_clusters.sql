-- Person IDs (final x read as X) linked through shared badges: connected components by reachability.
WITH RECURSIVE nodes AS (
  SELECT DISTINCT regexp_replace(person_id, 'x$', 'X') AS id FROM persons
  UNION SELECT DISTINCT regexp_replace(person_id, 'x$', 'X') FROM badges
),
pb AS (SELECT DISTINCT regexp_replace(person_id, 'x$', 'X') AS id, badge FROM badges),
edge AS (SELECT DISTINCT a.id AS a, b.id AS b FROM pb a JOIN pb b ON a.badge = b.badge),
reach(a, b) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.a, e.b FROM reach r JOIN edge e ON r.b = e.a
),
comp AS (SELECT a AS id, min(b) AS cluster FROM reach GROUP BY a)
SELECT id AS person_id, cluster, CAST(count(*) OVER (PARTITION BY cluster) AS BIGINT) AS size FROM comp
