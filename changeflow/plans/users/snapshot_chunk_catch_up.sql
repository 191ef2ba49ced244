-- uses: valid_changes, typed_parts
WITH writes AS (
    SELECT seq, c.user_id, c.is_delete, c.username, c.phone_num, c.login_time, i.status
    FROM valid_changes c JOIN typed_parts i USING (feed, seq)
    WHERE feed = 'user_feed' AND part = 'image'
    UNION ALL
    SELECT seq, b.user_id, true, NULL, NULL, NULL, NULL
    FROM valid_changes c JOIN typed_parts b USING (feed, seq)
    WHERE feed = 'user_feed' AND part = 'before' AND op = 'u' AND b.user_id <> c.user_id
),
placed AS (
    SELECT user_id, chunk_id, low_seq, (SELECT max(high_seq) FROM user_chunks) AS as_of_seq
    FROM (SELECT user_id FROM writes UNION SELECT user_id FROM user_chunk_rows)
    LEFT JOIN user_chunks ON user_id BETWEEN first_user_id AND last_user_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY low_seq DESC, chunk_id DESC) = 1
),
versions AS (
    SELECT user_id, username, phone_num, make_timestamp(epoch_us(login_time)) AS login_time, status, chunk_id,
           NULL::BIGINT AS last_seq, as_of_seq, false AS is_delete
    FROM placed JOIN user_chunk_rows USING (user_id, chunk_id)
    UNION ALL
    SELECT user_id, username, phone_num, login_time, status, chunk_id, seq, as_of_seq, is_delete
    FROM placed JOIN writes USING (user_id)
    WHERE seq <= as_of_seq AND (low_seq IS NULL OR seq > low_seq)
)
SELECT * EXCLUDE (is_delete)
FROM versions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_seq DESC NULLS LAST) = 1 AND NOT is_delete
