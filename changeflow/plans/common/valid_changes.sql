-- The well-formed own records of both feeds whose image has a user id, at any position.
-- uses: own_records, typed_parts
SELECT r.feed, r.seq, r.arrived_at, r.op, r.op = 'd' AS is_delete,
       i.id, i.user_id, i.price, i.action_time, i.pay_method, i.remark,
       CASE WHEN NOT is_delete THEN i.username END AS username,
       CASE WHEN NOT is_delete THEN i.phone_num END AS phone_num,
       CASE WHEN NOT is_delete THEN i.login_time END AS login_time,
       CASE WHEN NOT is_delete THEN coalesce(i.status, 0) END AS status,
       s.committed_at, s.log_file, s.log_pos, s.row_no
FROM own_records r
JOIN typed_parts i ON i.feed = r.feed AND i.seq = r.seq AND i.part = 'image' AND i.user_id IS NOT NULL
LEFT JOIN typed_parts s ON s.feed = r.feed AND s.seq = r.seq AND s.part = 'source'
