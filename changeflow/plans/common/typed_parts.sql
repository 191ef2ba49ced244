-- The objects in each record as typed rows, with the columns of both tables and of the source block.
-- uses: field_values
SELECT feed, seq, part,
       max(as_id) FILTER (field = 'id') AS id,
       max(as_id) FILTER (field = 'user_id') AS user_id,
       max(as_text) FILTER (field = 'username') AS username,
       max(as_text) FILTER (field = 'phone_num') AS phone_num,
       max(as_time) FILTER (field = 'login_time') AS login_time,
       max(as_integer) FILTER (field = 'status') AS status,
       max(as_integer) FILTER (field = 'price') AS price,
       max(as_time) FILTER (field = 'action_time') AS action_time,
       max(as_integer) FILTER (field = 'pay_method') AS pay_method,
       max(as_text) FILTER (field = 'remark') AS remark,
       max(as_time) FILTER (field = 'ts_ms') AS committed_at,
       max(as_text) FILTER (field = 'file') AS log_file,
       max(as_id) FILTER (field = 'pos') AS log_pos,
       max(as_id) FILTER (field = 'row') AS row_no
FROM field_values
GROUP BY feed, seq, part
