-- Every career history split on '|' into numbered entries (trailing empties removed).
WITH p AS (
  SELECT person_id, string_split(regexp_replace(coalesce(career_text, ''), '\|+$', ''), '|') AS parts
  FROM persons
)
SELECT person_id, CAST(i AS INTEGER) AS entry_no, parts[i] AS entry
FROM p, range(1, len(parts) + 1) r(i)
