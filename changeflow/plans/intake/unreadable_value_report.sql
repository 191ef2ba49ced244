-- uses: valid_changes, own_records, field_values
SELECT feed, seq, field, user_id,
       CASE WHEN field IN ('login_time', 'action_time') AND as_time IS NULL THEN 'bad_time'
            WHEN field = 'id' AND as_id IS NULL THEN 'bad_id'
            WHEN field IN ('username', 'phone_num', 'remark') AND kind IN ('OBJECT', 'ARRAY') THEN 'not_text'
            WHEN field NOT IN ('status', 'price', 'pay_method') THEN NULL
            WHEN as_integer IS NULL THEN 'overflow'
            WHEN kind IN ('OBJECT', 'ARRAY', 'VARCHAR') AND NOT regexp_full_match(as_text, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN 'not_a_number' END AS reason,
       json_extract(image, '$.' || field)::VARCHAR AS raw_value
FROM valid_changes
JOIN own_records USING (feed, seq)
JOIN field_values USING (feed, seq)
WHERE part = 'image' AND kind <> 'NULL' AND reason IS NOT NULL
  AND if(feed = 'user_feed',
         field IN ('username', 'phone_num', 'login_time', 'status') AND NOT is_delete,
         field IN ('id', 'price', 'action_time', 'pay_method', 'remark'))
