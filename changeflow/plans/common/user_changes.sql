-- The user snapshot at the cut, and the valid user changes above it.
-- uses: valid_changes
SELECT 100000000000 AS seq, false AS is_delete, user_id, username, phone_num,
       make_timestamp(epoch_us(login_time)) AS login_time, coalesce(status, 0) AS status,
       TIMESTAMP '0001-01-01' AS arrived_at
FROM user_info
UNION ALL
SELECT seq, is_delete, user_id, username, phone_num, login_time, status, arrived_at
FROM valid_changes
WHERE feed = 'user_feed' AND seq > 100000000000
