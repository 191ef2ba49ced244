-- uses: current_recharges, user_changes
SELECT action_time::DATE AS action_date, pay_method, status AS user_status, count(*) AS recharge_count,
       count(DISTINCT r.user_id) AS payer_count, sum(coalesce(price, 0))::BIGINT AS total_price
FROM current_recharges r
ASOF LEFT JOIN user_changes u ON r.user_id = u.user_id AND r.seq >= u.seq
GROUP BY ALL
