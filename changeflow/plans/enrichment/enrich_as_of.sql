-- uses: enriched_recharges
SELECT seq, id AS recharge_id, op, user_seq, dim_hit,
       struct_pack(user_id, username, phone_num, login_time, status) AS user_info,
       price, action_time, pay_method, remark
FROM enriched_recharges
