-- uses: valid_changes
SELECT seq, user_id, is_delete, erased,
       if(erased, NULL, username) AS username, if(erased, NULL, phone_num) AS phone_num,
       if(erased, NULL, login_time) AS login_time, if(erased, NULL, status) AS status
FROM (
    SELECT *, arg_max(is_delete, seq) OVER of_user
              AND NOT (max(seq) OVER of_user <= 100000000000 AND user_id IN (SELECT user_id FROM user_info)) AS erased
    FROM valid_changes
    WHERE feed = 'user_feed'
    WINDOW of_user AS (PARTITION BY user_id)
)
