-- Per arrival day: distinct deliveries, lines and drops.
SELECT CAST(arrived_at AS DATE) AS day, CAST(count(DISTINCT (drop_id, file_name, arrived_at)) AS BIGINT) AS deliveries,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT drop_id) AS BIGINT) AS drops
FROM drop_lines GROUP BY 1
