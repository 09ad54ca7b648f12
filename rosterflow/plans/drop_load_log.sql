-- Completion order and accepted/rejected data lines of every complete drop.
WITH req(file_name) AS (VALUES ('A01.csv'), ('A02.csv'), ('A05.csv'), ('A06.csv'), ('A08.csv'), ('A14.csv'),
                              ('A15.csv'), ('A30.csv'), ('A36.csv'), ('A99.csv'), ('B01.csv'), ('badges.csv')),
w(file_name, expected) AS (VALUES ('A01.csv', 29), ('A02.csv', 19), ('A05.csv', 8), ('A06.csv', 7),
       ('A08.csv', 14), ('A14.csv', 9), ('A30.csv', 6), ('A36.csv', 7), ('B01.csv', 19), ('badges.csv', 2)),
f AS (SELECT drop_id, file_name, min(arrived_at) AS first_at FROM drop_lines
      WHERE file_name IN (SELECT file_name FROM req) GROUP BY ALL),
c AS (SELECT drop_id, max(first_at) AS completed_at FROM f GROUP BY drop_id HAVING count(*) = 12),
o AS (SELECT drop_id, completed_at, CAST(row_number() OVER (ORDER BY completed_at, drop_id) AS INTEGER) AS load_order FROM c),
u AS (SELECT DISTINCT drop_id, file_name, line_no, line FROM drop_lines WHERE drop_id IN (SELECT drop_id FROM c)),
h AS (SELECT drop_id, file_name, min(regexp_replace(line, '^\x{FEFF}', '')) AS header FROM u WHERE line_no = 1 GROUP BY ALL),
d AS (SELECT u.drop_id, len(string_split(u.line, ',')) >= w.expected AS ok
      FROM u JOIN w USING (file_name) LEFT JOIN h USING (drop_id, file_name)
      WHERE h.header IS NULL OR regexp_replace(u.line, '^\x{FEFF}', '') <> h.header),
n AS (SELECT drop_id, sum(CASE WHEN ok THEN 1 ELSE 0 END) AS a, sum(CASE WHEN ok THEN 0 ELSE 1 END) AS r FROM d GROUP BY drop_id)
SELECT o.drop_id, o.completed_at, o.load_order, CAST(coalesce(n.a, 0) AS BIGINT) AS accepted_lines,
       CAST(coalesce(n.r, 0) AS BIGINT) AS rejected_lines
FROM o LEFT JOIN n USING (drop_id)
