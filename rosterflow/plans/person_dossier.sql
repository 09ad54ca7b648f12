-- One nested record per person: sorted names, posts and ranks, distinct award and relative counts.
-- Structs sort field by field with NULL fields first: each field is preceded by an
-- "is not null" marker (false sorts first) that is dropped after sorting.
WITH ids AS (SELECT person_id, list_sort(list(DISTINCT name)) AS names FROM persons GROUP BY person_id),
p AS (SELECT person_id,
        list_transform(list_sort(list(DISTINCT {
            'n1': unit_name IS NOT NULL, 'unit_name': unit_name, 'n2': title IS NOT NULL, 'title': title,
            'n3': start_date IS NOT NULL, 'start_date': start_date, 'n4': end_date IS NOT NULL,
            'end_date': end_date, 'n5': status IS NOT NULL, 'status': status})),
          lambda x: {'unit_name': x.unit_name, 'title': x.title, 'start_date': x.start_date,
                     'end_date': x.end_date, 'status': x.status}) AS posts
      FROM appointments GROUP BY person_id),
r AS (SELECT person_id,
        list_transform(list_sort(list(DISTINCT {
            'n1': approved_date IS NOT NULL, 'approved_date': approved_date,
            'n2': rank_label IS NOT NULL, 'rank_label': rank_label})),
          lambda x: {'rank_label': x.rank_label, 'approved_date': x.approved_date}) AS ranks
      FROM ranks GROUP BY person_id),
a AS (SELECT person_id, count(*) AS awards FROM (SELECT DISTINCT * FROM awards) GROUP BY person_id),
f AS (SELECT person_id, count(*) AS relatives FROM (SELECT DISTINCT * FROM family) GROUP BY person_id)
SELECT ids.person_id, ids.names,
       coalesce(p.posts, []) AS posts, coalesce(r.ranks, []) AS ranks,
       CAST(coalesce(a.awards, 0) AS BIGINT) AS awards, CAST(coalesce(f.relatives, 0) AS BIGINT) AS relatives
FROM ids LEFT JOIN p USING (person_id) LEFT JOIN r USING (person_id)
LEFT JOIN a USING (person_id) LEFT JOIN f USING (person_id)
