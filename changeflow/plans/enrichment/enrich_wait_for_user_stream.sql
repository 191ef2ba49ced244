-- The user's state is tried at the recharge's arrival, and at each user change in the ten minutes after.
-- uses: recharge_changes, user_changes
WITH streamed AS (
    SELECT * FROM recharge_changes WHERE seq > 100000000000
), moments AS (
    SELECT seq, user_id, arrived_at AS moment FROM streamed
    UNION
    SELECT r.seq, r.user_id, u.arrived_at
    FROM streamed r
    JOIN user_changes u
      ON u.user_id = r.user_id AND u.arrived_at BETWEEN r.arrived_at AND r.arrived_at + INTERVAL 10 MINUTE
), states AS (
    SELECT m.seq, m.user_id, moment, max(u.seq) AS user_seq
    FROM moments m
    JOIN user_changes u ON u.user_id = m.user_id AND u.arrived_at <= moment
    GROUP BY ALL
), releases AS (
    SELECT s.seq, moment, user_seq, username, status
    FROM states s
    JOIN user_changes u ON u.user_id = s.user_id AND u.seq = s.user_seq AND NOT u.is_delete
    QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY moment) = 1
)
SELECT seq, user_id, price, moment IS NOT NULL AS dim_hit, user_seq, username, status,
       coalesce((epoch_us(moment) - epoch_us(arrived_at)) // 1000, 600000) AS waited_ms
FROM streamed
LEFT JOIN releases USING (seq)
