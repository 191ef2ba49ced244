-- Positions are numbered so that they can be compared as one value. The snapshots lie at 0.
-- uses: envelope_changes
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY file_no, log_pos, row_no) AS place
    FROM envelope_changes
    WHERE (file_no, log_pos, row_no) > (999793, 17751300, 0)
    QUALIFY row_number() OVER (PARTITION BY table_name, file_no, log_pos, row_no ORDER BY payload DESC) = 1
),
users AS (
    SELECT 0 AS place, user_id, {'username': username, 'phone_num': phone_num, 'status': coalesce(status, 0),
                                 'login_time': make_timestamp(epoch_us(login_time))} AS found
    FROM user_info
    UNION ALL
    SELECT place, user_id, if(is_delete, NULL, {'username': username, 'phone_num': phone_num,
                                                'status': coalesce(status, 0), 'login_time': login_time})
    FROM numbered WHERE table_name = 'user_info'
),
recharges AS (
    SELECT 0 AS place, 999793 AS file_no, 17751300 AS log_pos, 0 AS row_no, id, user_id, price,
           make_timestamp(epoch_us(action_time)) AS action_time, pay_method, remark
    FROM recharge_info
    UNION ALL
    SELECT place, file_no, log_pos, row_no, id, user_id, price, action_time, pay_method, remark
    FROM numbered WHERE table_name = 'recharge_info'
)
SELECT file_no, log_pos, row_no, id AS recharge_id, found IS NOT NULL AS dim_hit,
       to_json({
           'userInfo': {'userId': r.user_id, 'username': found.username, 'phoneNum': found.phone_num,
                        'loginTime': floor(epoch_us(found.login_time) / 1000)::BIGINT, 'status': found.status},
           'price': price, 'actionTime': floor(epoch_us(action_time) / 1000)::BIGINT,
           'payMethod': pay_method, 'remark': remark
       })::VARCHAR AS message
FROM recharges r
ASOF LEFT JOIN users u ON r.user_id = u.user_id AND r.place >= u.place
