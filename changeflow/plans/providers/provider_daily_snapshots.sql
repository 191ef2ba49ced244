-- uses: provider_rows, provider_changes
SELECT snapshot_date, id, name, description, seq AS last_seq
FROM (SELECT DISTINCT committed_at::DATE AS snapshot_date FROM provider_rows)
JOIN provider_changes ON committed_at::DATE <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY seq DESC) = 1 AND NOT is_delete
