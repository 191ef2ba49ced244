-- uses: recharge_changes, user_changes
SELECT seen.seq, seen.user_id, price, user_seq, coalesce(NOT is_delete, false) AS dim_hit,
       username, phone_num, login_time, status
FROM (
    SELECT r.seq, r.user_id, r.price, max(u.seq) AS user_seq
    FROM (SELECT * FROM recharge_changes WHERE seq > 100000000000) r
    LEFT JOIN user_changes u ON u.user_id = r.user_id AND u.arrived_at <= r.arrived_at
    GROUP BY ALL
) seen
LEFT JOIN user_changes u ON u.user_id = seen.user_id AND u.seq = seen.user_seq
