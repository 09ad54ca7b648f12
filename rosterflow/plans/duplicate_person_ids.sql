-- National IDs under two or more names.
SELECT person_id, list_sort(list(DISTINCT name)) AS names
FROM persons GROUP BY person_id HAVING count(DISTINCT name) >= 2
