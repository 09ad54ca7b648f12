-- Data lines shorter than their file's layout.
WITH w(file_name, expected) AS (VALUES ('A01.csv', 29), ('A02.csv', 19), ('A05.csv', 8), ('A06.csv', 7),
       ('A08.csv', 14), ('A14.csv', 9), ('A30.csv', 6), ('A36.csv', 7), ('B01.csv', 19), ('badges.csv', 2)),
u AS (SELECT DISTINCT drop_id, file_name, line_no, line FROM drop_lines),
h AS (SELECT drop_id, file_name, min(regexp_replace(line, '^\x{FEFF}', '')) AS header
      FROM u WHERE line_no = 1 GROUP BY ALL)
SELECT u.drop_id, u.file_name, u.line_no, CAST(len(string_split(u.line, ',')) AS INTEGER) AS field_count,
       CAST(w.expected AS INTEGER) AS expected, u.line
FROM u JOIN w USING (file_name) LEFT JOIN h USING (drop_id, file_name)
WHERE (h.header IS NULL OR regexp_replace(u.line, '^\x{FEFF}', '') <> h.header)
  AND len(string_split(u.line, ',')) < w.expected
