-- uses: valid_changes
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY file_no, log_pos, row_no) AS version_no,
       file_no, log_pos, row_no, is_delete, version_no = count(*) OVER (PARTITION BY user_id) AS is_latest
FROM (
    SELECT user_id, try_cast(regexp_extract(log_file, '\.([0-9]{1,18})$', 1) AS BIGINT) AS file_no, log_pos, row_no,
           bool_or(is_delete) AS is_delete
    FROM valid_changes
    WHERE feed = 'user_feed'
    GROUP BY ALL
)
WHERE file_no IS NOT NULL AND log_pos IS NOT NULL AND row_no IS NOT NULL
