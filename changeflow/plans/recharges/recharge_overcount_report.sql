-- uses: recharge_changes, current_recharges
SELECT user_id, appended_count, appended_total, coalesce(kept_count, 0) AS current_count,
       coalesce(kept_total, 0) AS current_total, appended_total - current_total AS overcount
FROM (
    SELECT user_id, count(*) AS appended_count, sum(coalesce(price, 0))::BIGINT AS appended_total
    FROM recharge_changes
    GROUP BY user_id
)
LEFT JOIN (
    SELECT user_id, count(*) AS kept_count, sum(price)::BIGINT AS kept_total FROM current_recharges GROUP BY user_id
) USING (user_id)
