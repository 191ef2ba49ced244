-- uses: enriched_recharges, last_user_changes
SELECT seq, id AS recharge_id, user_id,
       CASE WHEN dim_hit AND is_present THEN 'changed' WHEN dim_hit THEN 'removed' ELSE 'appeared' END AS drift,
       if(drift = 'changed', differing, []) AS changed_fields
FROM (
    SELECT r.seq, id, user_id, dim_hit, NOT u.is_delete AS is_present,
           list_filter([if(r.phone_num IS DISTINCT FROM u.phone_num, 'phone_num', NULL),
                        if(r.status IS DISTINCT FROM u.status, 'status', NULL),
                        if(r.username IS DISTINCT FROM u.username, 'username', NULL)],
                       lambda name: name IS NOT NULL) AS differing
    FROM enriched_recharges r
    JOIN last_user_changes u USING (user_id)
)
WHERE dim_hit <> is_present OR len(differing) > 0
