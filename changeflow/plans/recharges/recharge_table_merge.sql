-- uses: current_recharges
SELECT id, user_id, price, action_time, pay_method, remark, seq AS last_seq FROM current_recharges
