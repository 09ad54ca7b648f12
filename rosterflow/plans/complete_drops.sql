-- Completeness of each drop: required files present, missing (sorted), complete, completed_at.
WITH req(file_name) AS (VALUES ('A01.csv'), ('A02.csv'), ('A05.csv'), ('A06.csv'), ('A08.csv'), ('A14.csv'),
                              ('A15.csv'), ('A30.csv'), ('A36.csv'), ('A99.csv'), ('B01.csv'), ('badges.csv')),
f AS (SELECT drop_id, file_name, min(arrived_at) AS first_at FROM drop_lines GROUP BY ALL),
d AS (SELECT DISTINCT drop_id FROM drop_lines),
p AS (SELECT d.drop_id, r.file_name, f.first_at FROM d CROSS JOIN req r
      LEFT JOIN f ON f.drop_id = d.drop_id AND f.file_name = r.file_name)
SELECT drop_id,
       CAST(count(first_at) AS INTEGER) AS files_present,
       coalesce(list_sort(list(file_name) FILTER (WHERE first_at IS NULL)), []::VARCHAR[]) AS missing,
       count(first_at) = 12 AS complete,
       CASE WHEN count(first_at) = 12 THEN max(first_at) END AS completed_at
FROM p GROUP BY drop_id
