-- uses: provider_changes
SELECT * FROM (
    SELECT coalesce(s.id, r.id) AS id,
           CASE WHEN r.id IS NULL THEN 'never_logged'
                WHEN r.is_delete THEN if(s.id IS NULL, NULL, 'wrongly_removed')
                WHEN s.id IS NULL THEN 'extra'
                WHEN s.name IS DISTINCT FROM r.name OR s.description IS DISTINCT FROM r.description THEN 'different'
           END AS finding,
           s.name AS source_name, s.description AS source_description,
           r.name AS replica_name, r.description AS replica_description
    FROM t_provider s
    FULL JOIN (
        SELECT * FROM provider_changes WHERE seq <= 300000000000 QUALIFY seq = max(seq) OVER (PARTITION BY id)
    ) r ON r.id = s.id
)
WHERE finding IS NOT NULL
