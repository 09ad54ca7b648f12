-- Per drop: distinct files, deliveries, first and last arrival and their spread in seconds.
SELECT drop_id, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(count(DISTINCT (file_name, arrived_at)) AS BIGINT) AS deliveries,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       CAST(epoch(max(arrived_at)) - epoch(min(arrived_at)) AS BIGINT) AS spread_seconds
FROM drop_lines GROUP BY drop_id
