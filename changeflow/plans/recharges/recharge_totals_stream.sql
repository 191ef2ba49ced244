-- uses: current_recharges
SELECT user_id, count(*) AS recharge_count, sum(coalesce(price, 0))::BIGINT AS total_price,
       max(action_time) AS last_action_time
FROM current_recharges
GROUP BY user_id
