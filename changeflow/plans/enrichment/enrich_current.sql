-- uses: recharge_changes, last_user_changes
SELECT r.seq, id AS recharge_id, op, user_id, coalesce(NOT is_delete, false) AS dim_hit,
       username, phone_num, login_time, status, price, action_time, pay_method, remark
FROM recharge_changes r
LEFT JOIN last_user_changes USING (user_id)
