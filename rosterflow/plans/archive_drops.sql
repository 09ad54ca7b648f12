-- Raw lines of complete drops, once per (drop, file, line) at the earliest arrival, with the load stamp.
WITH req(file_name) AS (VALUES ('A01.csv'), ('A02.csv'), ('A05.csv'), ('A06.csv'), ('A08.csv'), ('A14.csv'),
                              ('A15.csv'), ('A30.csv'), ('A36.csv'), ('A99.csv'), ('B01.csv'), ('badges.csv')),
f AS (SELECT drop_id, file_name, min(arrived_at) AS first_at FROM drop_lines
      WHERE file_name IN (SELECT file_name FROM req) GROUP BY ALL),
c AS (SELECT drop_id, max(first_at) AS completed_at FROM f GROUP BY drop_id HAVING count(*) = 12)
SELECT strftime(c.completed_at, '%Y%m%d%H%M') AS load_stamp, l.drop_id, l.file_name, l.line_no,
       min(l.arrived_at) AS arrived_at, arg_min(l.line, l.arrived_at) AS line
FROM drop_lines l JOIN c USING (drop_id)
GROUP BY ALL
