-- Row key of every distinct (name, person_id).
SELECT name, person_id,
       CASE WHEN regexp_full_match(coalesce(name, ''), '\s*') AND regexp_full_match(coalesce(person_id, ''), '\s*') THEN NULL
            ELSE upper(sha1(coalesce(name, '') || coalesce(person_id, ''))) END AS row_key
FROM (SELECT DISTINCT name, person_id FROM persons)
