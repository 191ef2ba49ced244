-- uses: current_recharges, last_user_changes
SELECT user_id, if(is_delete, 'deleted', 'unknown') AS reason, u.seq AS deleted_seq, count(*) AS recharge_count,
       sum(coalesce(price, 0))::BIGINT AS total_price, min(id) AS first_recharge_id
FROM current_recharges
LEFT JOIN last_user_changes u USING (user_id)
WHERE is_delete IS NOT false
GROUP BY ALL
