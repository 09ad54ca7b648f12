-- Repeated appointments per unit; near repeats by comparing all rows of a person and unit in pairs.
WITH d AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM appointments)),
p AS (
  SELECT DISTINCT a.id, a.unit_name
  FROM d a JOIN d b ON a.person_id = b.person_id AND a.unit_name IS NOT DISTINCT FROM b.unit_name AND a.id <> b.id
  WHERE (a.name = b.name OR coalesce(a.name, '') = '' OR coalesce(b.name, '') = '')
    AND (a.is_leadership_member = b.is_leadership_member OR coalesce(a.is_leadership_member, '') = '' OR coalesce(b.is_leadership_member, '') = '')
    AND (a.member_type = b.member_type OR coalesce(a.member_type, '') = '' OR coalesce(b.member_type, '') = '')
    AND (a.title = b.title OR coalesce(a.title, '') = '' OR coalesce(b.title, '') = '')
    AND (a.is_leadership_post = b.is_leadership_post OR coalesce(a.is_leadership_post, '') = '' OR coalesce(b.is_leadership_post, '') = '')
    AND (a.post_order = b.post_order OR coalesce(a.post_order, '') = '' OR coalesce(b.post_order, '') = '')
    AND (a.team_order = b.team_order OR coalesce(a.team_order, '') = '' OR coalesce(b.team_order, '') = '')
    AND (a.start_date = b.start_date OR coalesce(a.start_date, '') = '' OR coalesce(b.start_date, '') = '')
    AND (a.start_doc = b.start_doc OR coalesce(a.start_doc, '') = '' OR coalesce(b.start_doc, '') = '')
    AND (a.selection_method = b.selection_method OR coalesce(a.selection_method, '') = '' OR coalesce(b.selection_method, '') = '')
    AND (a.is_exceptional = b.is_exceptional OR coalesce(a.is_exceptional, '') = '' OR coalesce(b.is_exceptional, '') = '')
    AND (a.status = b.status OR coalesce(a.status, '') = '' OR coalesce(b.status, '') = '')
    AND (a.end_date = b.end_date OR coalesce(a.end_date, '') = '' OR coalesce(b.end_date, '') = '')
    AND (a.end_doc = b.end_doc OR coalesce(a.end_doc, '') = '' OR coalesce(b.end_doc, '') = '')
    AND (a.change_reason = b.change_reason OR coalesce(a.change_reason, '') = '' OR coalesce(b.change_reason, '') = '')
    AND (a.output_flag = b.output_flag OR coalesce(a.output_flag, '') = '' OR coalesce(b.output_flag, '') = '')
    AND (a.primary_post = b.primary_post OR coalesce(a.primary_post, '') = '' OR coalesce(b.primary_post, '') = '')),
r AS (SELECT unit_name, count(*) AS n FROM appointments GROUP BY unit_name),
u AS (SELECT unit_name, count(*) AS n FROM d GROUP BY unit_name),
q AS (SELECT unit_name, count(*) AS n FROM p GROUP BY unit_name)
SELECT r.unit_name, r.n - u.n AS exact_repeats, coalesce(q.n, 0) AS near_repeats
FROM r JOIN u ON r.unit_name IS NOT DISTINCT FROM u.unit_name
LEFT JOIN q ON r.unit_name IS NOT DISTINCT FROM q.unit_name
WHERE r.n > u.n OR q.n > 0
