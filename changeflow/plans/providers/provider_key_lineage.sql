-- Chains are walked one hop at a time.
-- uses: provider_rows
WITH RECURSIVE events AS (
    SELECT seq, before_row.id AS old_id, if(op = 'u', after_row.id, NULL) AS new_id
    FROM provider_rows
    WHERE (op = 'u' AND before_row.id <> after_row.id) OR (op = 'd' AND before_row.id IS NOT NULL)
), moves AS (
    SELECT m.*, e.seq AS next_seq
    FROM (SELECT * FROM events WHERE new_id IS NOT NULL) m
    ASOF LEFT JOIN events e ON e.old_id = m.new_id AND m.seq < e.seq
), walk AS (
    SELECT seq, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, next_seq FROM moves
    UNION ALL
    SELECT w.seq, w.old_id, w.new_id, m.new_id, w.hops + 1, m.next_seq FROM walk w JOIN moves m ON m.seq = w.next_seq
)
SELECT seq, old_id, new_id, final_id, hops, next_seq IS NOT NULL AS is_deleted
FROM walk
QUALIFY hops = max(hops) OVER (PARTITION BY seq)
