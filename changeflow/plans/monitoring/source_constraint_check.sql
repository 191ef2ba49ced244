-- uses: valid_changes, provider_rows
SELECT * FROM (
    SELECT feed AS log_name, seq, unnest(['username', 'login_time', 'phone_num', 'status']) AS field,
           unnest([CASE WHEN username IS NULL THEN 'not_null' WHEN length(username) > 255 THEN 'too_long' END,
                   CASE WHEN login_time IS NULL THEN 'not_null' END,
                   CASE WHEN length(phone_num) > 128 THEN 'too_long' END,
                   CASE WHEN status NOT BETWEEN -128 AND 127 THEN 'out_of_range' END]) AS rule
    FROM valid_changes
    WHERE feed = 'user_feed' AND NOT is_delete
    UNION ALL
    SELECT feed, seq, unnest(['id', 'price', 'pay_method', 'remark']),
           unnest([CASE WHEN id IS NULL THEN 'not_null' END,
                   CASE WHEN price IS NULL THEN 'not_null' END,
                   CASE WHEN pay_method IS NULL THEN 'not_null'
                        WHEN pay_method NOT BETWEEN -128 AND 127 THEN 'out_of_range' END,
                   CASE WHEN length(remark) > 128 THEN 'too_long' END])
    FROM valid_changes
    WHERE feed = 'recharge_feed' AND NOT is_delete
    UNION ALL
    SELECT 'provider_log', seq, unnest(['id', 'name', 'description']),
           unnest([CASE WHEN after_row.id IS NULL THEN 'not_null' END,
                   CASE WHEN length(after_row.name) > 32 THEN 'too_long' END,
                   CASE WHEN length(after_row.description) > 64 THEN 'too_long' END])
    FROM provider_rows
    WHERE op IN ('r', 'c', 'u') AND after_row IS NOT NULL
)
WHERE rule IS NOT NULL
