-- uses: feed_rows, valid_changes
SELECT feed, arrival_date, count(*) AS delivered,
       count(*) FILTER (fate = 'stray') AS strays, count(*) FILTER (fate = 'repeat') AS repeats,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'in_snapshot') AS in_snapshot,
       count(*) FILTER (fate = 'delete') AS deletes, count(*) FILTER (fate = 'upsert') AS upserts
FROM (
    SELECT feed, r.arrived_at::DATE AS arrival_date,
           CASE WHEN NOT is_own THEN 'stray'
                WHEN row_number() OVER (PARTITION BY feed, seq) > 1 THEN 'repeat'
                WHEN user_id IS NULL THEN 'rejected'
                WHEN seq <= 100000000000 THEN 'in_snapshot'
                WHEN is_delete THEN 'delete'
                ELSE 'upsert' END AS fate
    FROM feed_rows r
    LEFT JOIN valid_changes USING (feed, seq)
)
GROUP BY ALL
