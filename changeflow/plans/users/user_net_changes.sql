-- uses: user_changes
WITH marks AS (
    SELECT user_id, max(seq) FILTER (seq <= 200000000000) AS old_seq, max(seq) AS new_seq,
           count(*) FILTER (seq > 200000000000) AS change_count
    FROM user_changes
    WHERE seq <= 400000000000
    GROUP BY user_id
), upserts AS (
    SELECT user_id, seq, struct_pack(username, phone_num, login_time, status) AS content
    FROM user_changes
    WHERE NOT is_delete
)
SELECT m.user_id, CASE WHEN b.seq IS NULL THEN 'c' WHEN a.seq IS NULL THEN 'd' ELSE 'u' END AS op,
       b.content AS before_row, a.content AS after_row, change_count
FROM marks m
LEFT JOIN upserts b ON b.user_id = m.user_id AND b.seq = old_seq
LEFT JOIN upserts a ON a.user_id = m.user_id AND a.seq = new_seq
WHERE b.content IS DISTINCT FROM a.content
