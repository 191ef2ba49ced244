-- uses: valid_changes
SELECT seq, user_id, op, is_delete, username, phone_num, login_time, status
FROM valid_changes
WHERE feed = 'user_feed'
