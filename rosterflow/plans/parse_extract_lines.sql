-- Lines of .csv files as comma-split fields, each (drop, file, line) once, headers removed.
WITH u AS (SELECT DISTINCT drop_id, file_name, line_no, line FROM drop_lines WHERE file_name LIKE '%.csv'),
h AS (SELECT drop_id, file_name, min(regexp_replace(line, '^\x{FEFF}', '')) AS header
      FROM u WHERE line_no = 1 GROUP BY ALL)
SELECT u.drop_id, u.file_name, u.line_no, string_split(u.line, ',') AS fields
FROM u LEFT JOIN h USING (drop_id, file_name)
WHERE h.header IS NULL OR regexp_replace(u.line, '^\x{FEFF}', '') <> h.header
