-- uses: user_changes
WITH turning_points AS (
    SELECT * FROM user_changes
    QUALIFY is_delete OR struct_pack(is_delete, username, phone_num, login_time, status) IS DISTINCT FROM
        lag(struct_pack(is_delete, username, phone_num, login_time, status)) OVER (PARTITION BY user_id ORDER BY seq)
), ranges AS (
    SELECT *, lead(seq) OVER (PARTITION BY user_id ORDER BY seq) AS valid_to_seq FROM turning_points
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS version_no, seq AS valid_from_seq,
       valid_to_seq, valid_to_seq IS NULL AS is_current, username, phone_num, login_time, status
FROM ranges
WHERE NOT is_delete
