-- uses: enriched_recharges, user_changes
SELECT r.seq, id AS recharge_id, r.user_id, price,
       CASE WHEN user_seq IS NOT NULL THEN 'deleted' WHEN u.seq IS NOT NULL THEN 'created_later' ELSE 'unknown' END
           AS reason,
       u.seq AS repair_seq, u.username, u.phone_num, u.login_time, u.status
FROM enriched_recharges r
LEFT JOIN (
    SELECT * FROM user_changes WHERE NOT is_delete QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1
) u ON u.user_id = r.user_id AND r.user_seq IS NULL
WHERE NOT dim_hit
