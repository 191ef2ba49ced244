-- uses: own_records
SELECT 'user_info' AS table_name, 100000000000 AS seq, true AS from_snapshot,
       to_json({'before': NULL, 'after': {
           'user_id': user_id, 'username': username, 'phone_num': phone_num,
           'login_time': floor(epoch_us(login_time) / 1000)::BIGINT, 'status': status
       }, 'op': 'r'})::VARCHAR AS payload
FROM user_info
UNION ALL
SELECT 'recharge_info', 100000000000, true,
       to_json({'before': NULL, 'after': {
           'id': id, 'user_id': user_id, 'price': price,
           'action_time': floor(epoch_us(action_time) / 1000)::BIGINT, 'pay_method': pay_method, 'remark': remark
       }, 'op': 'r'})::VARCHAR
FROM recharge_info
UNION ALL
SELECT table_name, seq, false, payload FROM own_records WHERE seq > 100000000000
