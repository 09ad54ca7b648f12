WITH clock AS (SELECT max(arrived_at) AS latest FROM drop_lines),
required AS (
  SELECT unnest(['A01.csv','A02.csv','A05.csv','A06.csv','A08.csv','A14.csv','A15.csv','A30.csv','A36.csv',
                 'A99.csv','B01.csv','badges.csv']) AS file_name),
drops AS (SELECT drop_id, min(arrived_at) + INTERVAL 24 HOUR AS deadline FROM drop_lines GROUP BY drop_id),
arrivals AS (SELECT drop_id, file_name, min(arrived_at) AS arrived FROM drop_lines GROUP BY ALL),
files AS (
  SELECT d.drop_id, d.deadline, r.file_name, a.arrived
  FROM drops d CROSS JOIN required r LEFT JOIN arrivals a USING (drop_id, file_name))
SELECT drop_id, deadline,
       list(file_name ORDER BY file_name) FILTER (arrived IS NULL OR arrived > deadline) AS missing,
       CASE WHEN count(arrived) = 12 THEN max(arrived) END AS completed_at
FROM files, clock
WHERE deadline < latest
GROUP BY drop_id, deadline
HAVING count(*) FILTER (arrived IS NULL OR arrived > deadline) > 0
