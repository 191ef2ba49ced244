-- uses: valid_changes
WITH delivered AS (
    SELECT seq, user_id, is_delete, epoch_us(arrived_at) AS arrival,
           row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, seq DESC) = 1 AS arrived_last
    FROM valid_changes
    WHERE feed = 'user_feed'
)
SELECT late.seq, late.user_id, late.is_delete, max(newer.seq) AS newest_seq,
       max(late.arrival - newer.arrival) // 1000 AS late_by_ms, late.arrived_last
FROM delivered late
JOIN delivered newer ON newer.user_id = late.user_id AND newer.seq > late.seq AND newer.arrival < late.arrival
GROUP BY late.seq, late.user_id, late.is_delete, late.arrived_last
