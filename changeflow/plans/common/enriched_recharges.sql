-- Each recharge change with the user change that held at its position, and its JSON message.
-- uses: recharge_changes, user_changes
SELECT r.*, u.seq AS user_seq, coalesce(NOT u.is_delete, false) AS dim_hit,
       u.username, u.phone_num, u.login_time, u.status,
       to_json({
           'userInfo': {'userId': r.user_id, 'username': u.username, 'phoneNum': u.phone_num,
                        'loginTime': floor(epoch_us(u.login_time) / 1000)::BIGINT, 'status': u.status},
           'price': r.price, 'actionTime': floor(epoch_us(r.action_time) / 1000)::BIGINT,
           'payMethod': r.pay_method, 'remark': r.remark
       })::VARCHAR AS message
FROM recharge_changes r
ASOF LEFT JOIN user_changes u ON r.user_id = u.user_id AND r.seq >= u.seq
