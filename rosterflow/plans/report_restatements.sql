-- Counts of every unit and month after each load: load 0 is the appointments table, then the drops in order.
WITH required AS (
  SELECT unnest(['A01.csv','A02.csv','A05.csv','A06.csv','A08.csv','A14.csv','A15.csv','A30.csv','A36.csv',
                 'A99.csv','B01.csv','badges.csv']) AS file_name),
arrivals_of AS (SELECT drop_id, file_name, min(arrived_at) AS arrived FROM drop_lines SEMI JOIN required USING (file_name) GROUP BY ALL),
loads AS (
  SELECT drop_id, row_number() OVER (ORDER BY max(arrived), drop_id)::INT AS load_order
  FROM arrivals_of GROUP BY drop_id HAVING count(*) = 12),
lines AS (
  SELECT drop_id, line_no, arg_min(line, arrived_at) AS line FROM drop_lines
  WHERE file_name = 'A02.csv' AND drop_id IN (SELECT drop_id FROM loads) GROUP BY ALL),
heads AS (SELECT drop_id, ltrim(line, chr(65279)) AS header FROM lines WHERE line_no = 1),
fields AS (
  SELECT l.drop_id, string_split(l.line, ',') AS f FROM lines l LEFT JOIN heads h USING (drop_id)
  WHERE ltrim(l.line, chr(65279)) IS DISTINCT FROM h.header),
posts AS (
  SELECT 0 AS load_order, unit_name, start_date, end_date, status FROM appointments
  UNION ALL
  SELECT load_order, f[3], f[10], f[15], f[14] FROM fields JOIN loads USING (drop_id) WHERE len(f) >= 19),
padded AS (
  SELECT load_order, unit_code, status,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}') THEN start_date || '01' ELSE start_date END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}') THEN end_date || '01' ELSE nullif(trim(end_date), '') END AS e
  FROM posts JOIN (SELECT DISTINCT unit_name, unit_code FROM units) USING (unit_name)
  WHERE regexp_full_match(start_date, '[0-9]{4}|[0-9]{6}|[0-9]{8}')
    AND (end_date IS NULL OR trim(end_date) = '' OR regexp_full_match(end_date, '[0-9]{4}|[0-9]{6}|[0-9]{8}'))),
months AS (
  SELECT strftime(m, '%Y%m') AS month FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
counted AS (
  SELECT load_order, unit_code, month,
         count(*) FILTER (status = '在任' AND s < month || '31' OR status = '已免' AND s < month || '31' AND month || '31' < e) AS h,
         count(*) FILTER (left(s, 6) = month) AS a, count(*) FILTER (left(e, 6) = month) AS d
  FROM padded, months GROUP BY ALL),
grid AS (
  SELECT o.load_order, u.unit_code, month
  FROM (SELECT 0 AS load_order UNION ALL SELECT load_order FROM loads) o, (SELECT DISTINCT unit_code FROM padded) u, months),
summed AS (
  SELECT load_order, unit_code, month, sum(coalesce(h, 0)) OVER w AS h, sum(coalesce(a, 0)) OVER w AS a, sum(coalesce(d, 0)) OVER w AS d
  FROM grid LEFT JOIN counted USING (load_order, unit_code, month)
  WINDOW w AS (PARTITION BY unit_code, month ORDER BY load_order)),
report AS (
  SELECT load_order, unit_code, month, CASE WHEN h > 0 THEN h END AS h, CASE WHEN h > 0 THEN a END AS a, CASE WHEN h > 0 THEN d END AS d
  FROM summed),
sides AS (
  SELECT *, lag(h) OVER w AS h0, lag(a) OVER w AS a0, lag(d) OVER w AS d0
  FROM report WINDOW w AS (PARTITION BY unit_code, month ORDER BY load_order))
SELECT drop_id, load_order, month, unit_code, h0::BIGINT AS headcount_before, h::BIGINT AS headcount_after,
       a0::BIGINT AS arrivals_before, a::BIGINT AS arrivals_after, d0::BIGINT AS departures_before, d::BIGINT AS departures_after
FROM sides JOIN loads USING (load_order)
WHERE h0 IS DISTINCT FROM h OR a0 IS DISTINCT FROM a OR d0 IS DISTINCT FROM d
