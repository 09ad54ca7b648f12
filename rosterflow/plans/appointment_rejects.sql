-- Appointments whose dates the staffing report cannot read, with the first reason that applies.
SELECT person_id, unit_name, title, start_date, end_date, status,
       CASE WHEN regexp_full_match(coalesce(start_date, ''), '\s*') THEN 'blank start'
            WHEN NOT regexp_full_match(start_date, '\d{4}|\d{6}|\d{8}') THEN 'unreadable start'
            ELSE 'unreadable end' END AS reason
FROM appointments
WHERE regexp_full_match(coalesce(start_date, ''), '\s*')
   OR NOT regexp_full_match(start_date, '\d{4}|\d{6}|\d{8}')
   OR (NOT regexp_full_match(coalesce(end_date, ''), '\s*') AND NOT regexp_full_match(end_date, '\d{4}|\d{6}|\d{8}'))
