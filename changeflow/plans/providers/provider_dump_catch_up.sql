-- uses: provider_changes
SELECT id, name, description
FROM (
    SELECT 300000000000 AS seq, false AS is_delete, id, name, description FROM t_provider
    UNION ALL
    SELECT seq, is_delete, id, name, description FROM provider_changes WHERE seq > 300000000000 AND seq <= 400000000000
)
QUALIFY seq = max(seq) OVER (PARTITION BY id) AND NOT is_delete
