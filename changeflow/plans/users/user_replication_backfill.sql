-- uses: user_changelog
SELECT seq, to_json({'user_id': user_id})::VARCHAR AS msg_key,
       if(row_kind = '-D', NULL, to_json({
           'user_id': user_id, 'username': username, 'phone_num': phone_num,
           'login_time': floor(login_us / 1000)::BIGINT, 'status': status
       })::VARCHAR) AS msg_value,
       seq = 100000000000 AS from_snapshot
FROM (
    SELECT 100000000000 AS seq, '+I' AS row_kind, user_id, username, phone_num, epoch_us(login_time) AS login_us, status
    FROM user_info
    UNION ALL
    SELECT seq, row_kind, user_id, username, phone_num, epoch_us(login_time), status
    FROM user_changelog
    WHERE seq > 100000000000 AND row_kind <> '-U'
)
