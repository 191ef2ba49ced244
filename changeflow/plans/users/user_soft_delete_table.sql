-- uses: user_changes
SELECT * EXCLUDE (deleted_seq), deleted_seq IS NOT NULL AS is_deleted, deleted_seq
FROM (
    SELECT *, (SELECT min(seq) FROM user_changes d WHERE d.user_id = u.user_id AND d.seq > u.last_seq) AS deleted_seq
    FROM (
        SELECT user_id, username, phone_num, login_time, status,
               min(seq) OVER (PARTITION BY user_id) AS first_seq, seq AS last_seq
        FROM user_changes
        WHERE NOT is_delete
        QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
    ) u
)
