-- The recharge snapshot at the cut, and the valid recharge changes above it.
-- uses: valid_changes
SELECT 100000000000 AS seq, 'r' AS op, id, user_id, price, make_timestamp(epoch_us(action_time)) AS action_time,
       pay_method, remark, NULL::TIMESTAMP AS arrived_at
FROM recharge_info
UNION ALL
SELECT seq, op, id, user_id, price, action_time, pay_method, remark, arrived_at
FROM valid_changes
WHERE feed = 'recharge_feed' AND seq > 100000000000
