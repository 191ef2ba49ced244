-- uses: user_changes
SELECT as_of_seq, user_id, username, phone_num, login_time, status, seq AS last_seq
FROM (SELECT *, unnest([200000000000, 300000000000, 400000000000]) AS as_of_seq FROM user_changes)
WHERE seq <= as_of_seq
QUALIFY row_number() OVER (PARTITION BY as_of_seq, user_id ORDER BY seq DESC) = 1 AND NOT is_delete
