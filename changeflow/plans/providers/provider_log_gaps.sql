-- uses: provider_rows, provider_changes
SELECT c.seq, c.id,
       CASE WHEN op IN ('r', 'c') THEN if(p.is_delete, NULL, 'insert_over_live')
            WHEN p.is_delete THEN 'change_after_removal'
            WHEN op = 'u' AND (before_row.name IS DISTINCT FROM p.name
                               OR before_row.description IS DISTINCT FROM p.description) THEN 'before_mismatch'
       END AS finding,
       p.seq AS previous_seq
FROM (
    SELECT *, CASE WHEN op IN ('r', 'c') THEN after_row.id WHEN op IN ('u', 'd') THEN before_row.id END AS id
    FROM provider_rows
) c
ASOF JOIN provider_changes p ON p.id = c.id AND c.seq > p.seq
WHERE finding IS NOT NULL
