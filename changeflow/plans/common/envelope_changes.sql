-- The valid changes whose own source block names their feed's table and a complete position.
-- uses: parsed_records, typed_parts
SELECT * FROM (
    SELECT r.doc ->> '$.source.table' AS table_name, r.payload, r.op = 'd' AS is_delete,
           try_cast(regexp_extract(s.log_file, '\.([0-9]{1,18})$', 1) AS BIGINT) AS file_no, s.log_pos, s.row_no,
           i.id, i.user_id, i.price, i.action_time, i.pay_method, i.remark,
           i.username, i.phone_num, i.login_time, i.status
    FROM parsed_records r
    JOIN typed_parts i ON i.feed = r.feed AND i.seq = r.seq AND i.part = 'image' AND i.user_id IS NOT NULL
    JOIN typed_parts s ON s.feed = r.feed AND s.seq = r.seq AND s.part = 'source'
    WHERE (r.doc ->> '$.source.db') = 'topup' AND (r.doc ->> '$.source.table') = replace(r.feed, '_feed', '_info')
)
WHERE file_no IS NOT NULL AND log_pos IS NOT NULL AND row_no IS NOT NULL
