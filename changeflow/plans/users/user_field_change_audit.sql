-- uses: user_changes
SELECT seq, field, user_id, lag(seq) OVER earlier AS previous_seq, lag(text) OVER earlier AS old_value,
       text AS new_value
FROM (
    SELECT seq, user_id, is_delete, unnest(['username', 'phone_num', 'login_time', 'status']) AS field,
           unnest([username, phone_num, floor(epoch_us(login_time) / 1000)::BIGINT::VARCHAR, status::VARCHAR]) AS text
    FROM user_changes
)
WINDOW earlier AS (PARTITION BY user_id, field ORDER BY seq)
QUALIFY NOT is_delete AND NOT lag(is_delete) OVER earlier AND old_value IS DISTINCT FROM new_value
