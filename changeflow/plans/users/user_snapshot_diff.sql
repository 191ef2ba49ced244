SELECT user_id, CASE WHEN before_row IS NULL THEN 'c' WHEN after_row IS NULL THEN 'd' ELSE 'u' END AS op,
       before_row, after_row,
       list_filter([if(before_row.login_time IS DISTINCT FROM after_row.login_time, 'login_time', NULL),
                    if(before_row.phone_num IS DISTINCT FROM after_row.phone_num, 'phone_num', NULL),
                    if(before_row.status IS DISTINCT FROM after_row.status, 'status', NULL),
                    if(before_row.username IS DISTINCT FROM after_row.username, 'username', NULL)],
                   lambda name: name IS NOT NULL AND before_row IS NOT NULL AND after_row IS NOT NULL)
           AS changed_fields
FROM (
    SELECT user_id, struct_pack(username, phone_num, login_time := make_timestamp(epoch_us(login_time)), status)
           AS before_row
    FROM user_backup
)
FULL JOIN (
    SELECT user_id, struct_pack(username, phone_num, login_time := make_timestamp(epoch_us(login_time)), status)
           AS after_row
    FROM user_info
) USING (user_id)
WHERE before_row IS DISTINCT FROM after_row
