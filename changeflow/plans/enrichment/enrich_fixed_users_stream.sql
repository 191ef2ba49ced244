-- uses: valid_changes
SELECT seq, u.user_id IS NOT NULL AS dim_hit,
       to_json({
           'userInfo': {'userId': r.user_id, 'username': u.username, 'phoneNum': u.phone_num,
                        'loginTime': floor(epoch_us(u.login_time) / 1000)::BIGINT,
                        'status': if(dim_hit, coalesce(u.status, 0), NULL)},
           'price': price, 'actionTime': epoch_ms(action_time), 'payMethod': pay_method, 'remark': remark
       })::VARCHAR AS message
FROM valid_changes r
LEFT JOIN user_info u ON u.user_id = r.user_id
WHERE feed = 'recharge_feed'
