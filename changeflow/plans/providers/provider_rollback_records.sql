-- uses: provider_rows
SELECT id, action, name, description, seq AS first_seq
FROM (
    SELECT seq, before_row.id AS id, 'restore' AS action, before_row.name AS name,
           before_row.description AS description
    FROM provider_rows
    WHERE op = 'd' OR (op = 'u' AND after_row.id IS NOT NULL)
    UNION ALL
    SELECT seq, after_row.id, if(op = 'u' AND before_row.id IS NULL, 'unknown', 'remove'), NULL, NULL
    FROM provider_rows
    WHERE op IN ('r', 'c') OR (op = 'u' AND before_row.id IS DISTINCT FROM after_row.id)
)
WHERE seq > 400000000000 AND id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY id)
