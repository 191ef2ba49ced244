-- uses: last_user_changes
SELECT user_id, username, phone_num, login_time, status, seq AS last_seq FROM last_user_changes WHERE NOT is_delete
