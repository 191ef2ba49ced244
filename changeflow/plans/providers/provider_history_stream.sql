-- uses: provider_changes
SELECT id, seq AS valid_from_seq, lead(seq) OVER later AS valid_to_seq,
       lead(if(is_delete, 'removal', 'put')) OVER later AS ended_by, name, description
FROM provider_changes
WINDOW later AS (PARTITION BY id ORDER BY seq)
QUALIFY NOT is_delete
