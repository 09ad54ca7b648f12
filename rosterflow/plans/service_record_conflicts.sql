-- Records that contradict the dates of starting work or leaving; every date is compared with every other.
WITH w AS (SELECT DISTINCT person_id, work_start_date AS d FROM persons
           WHERE regexp_full_match(work_start_date, '\d{4}|\d{6}|\d{8}')),
x AS (SELECT DISTINCT person_id, exit_date AS d FROM exits WHERE regexp_full_match(exit_date, '\d{4}|\d{6}|\d{8}')),
a AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM appointments)
      WHERE regexp_full_match(start_date, '\d{4}|\d{6}|\d{8}')),
r AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM ranks)
      WHERE regexp_full_match(approved_date, '\d{4}|\d{6}|\d{8}')),
s AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM awards)
      WHERE regexp_full_match(approved_date, '\d{4}|\d{6}|\d{8}')),
hits AS (
  SELECT person_id, 'post_before_work' AS rule, id FROM a JOIN w USING (person_id) GROUP BY person_id, id
  HAVING bool_and(left(start_date, length(d)) < left(d, length(start_date)))
  UNION ALL
  SELECT person_id, 'post_after_exit', id FROM a JOIN x USING (person_id) GROUP BY person_id, id
  HAVING bool_and(left(start_date, length(d)) > left(d, length(start_date)))
  UNION ALL
  SELECT person_id, 'open_post_after_exit', id FROM a JOIN x USING (person_id) WHERE status = '在任' GROUP BY person_id, id
  HAVING bool_or(left(start_date, length(d)) < left(d, length(start_date)))
  UNION ALL
  SELECT person_id, 'rank_after_exit', id FROM r JOIN x USING (person_id) GROUP BY person_id, id
  HAVING bool_and(left(approved_date, length(d)) > left(d, length(approved_date)))
  UNION ALL
  SELECT person_id, 'award_after_exit', id FROM s JOIN x USING (person_id) GROUP BY person_id, id
  HAVING bool_and(left(approved_date, length(d)) > left(d, length(approved_date))))
SELECT person_id, rule, count(*) AS records FROM hits GROUP BY person_id, rule
