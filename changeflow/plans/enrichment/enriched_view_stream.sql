-- uses: current_recharges, last_user_changes
SELECT id, user_id, price, action_time, pay_method, remark, coalesce(NOT is_delete, false) AS dim_hit,
       username, phone_num, login_time, status
FROM current_recharges
LEFT JOIN last_user_changes USING (user_id)
