-- uses: valid_changes
SELECT feed, date_trunc('hour', coalesce(committed_at, arrived_at)) AS hour_start,
       count(*) FILTER (op IN ('c', 'r')) AS creates, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op NOT IN ('c', 'r', 'u', 'd')) AS others
FROM valid_changes
GROUP BY ALL
