-- uses: valid_changes
SELECT seq, op,
       {'user_id': user_id, 'username': NULL::VARCHAR, 'phone_num': NULL::VARCHAR,
        'login_time': NULL::TIMESTAMP, 'status': NULL::INTEGER} AS user_info,
       price, action_time, pay_method, remark
FROM valid_changes
WHERE feed = 'recharge_feed'
