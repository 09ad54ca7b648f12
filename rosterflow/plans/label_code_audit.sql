-- Labels missing from their dictionary domain, per source column, with counts.
WITH used AS (
  SELECT 'persons.sex_label' AS source_column, 'xb' AS domain, sex_label AS label FROM persons
  UNION ALL SELECT 'persons.origin_label', 'xzdq', origin_label FROM persons
  UNION ALL SELECT 'persons.birthplace_label', 'xzdq', birthplace_label FROM persons
  UNION ALL SELECT 'persons.ethnicity_label', 'mz', ethnicity_label FROM persons
  UNION ALL SELECT 'persons.health_label', 'p_jkzk', health_label FROM persons
  UNION ALL SELECT 'persons.affiliation_label', 'zzmm', affiliation_label FROM persons
  UNION ALL SELECT 'persons.status_label', 'jy_ryzt', status_label FROM persons
  UNION ALL SELECT 'ranks.rank_label', 'jy_zwjb', rank_label FROM ranks
  UNION ALL SELECT 'family.relation_label', 'p_jtgx', relation_label FROM family
  UNION ALL SELECT 'family.affiliation_label', 'zzmm', affiliation_label FROM family
)
SELECT source_column, domain, label, CAST(count(*) AS BIGINT) AS rows
FROM used u
WHERE label IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_dictionary d WHERE d.domain = u.domain AND d.label = u.label)
GROUP BY ALL
