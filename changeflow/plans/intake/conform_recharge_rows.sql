-- uses: own_records, typed_parts, field_values
SELECT seq, id AS recharge_id, user_id, price,
       CASE WHEN time_is_text THEN t.action_time - INTERVAL 8 HOUR ELSE t.action_time END AS action_time,
       pay_method, remark,
       list_filter(
           [if(id IS NULL, 'id', NULL), if(user_id IS NULL, 'user_id', NULL), if(price IS NULL, 'price', NULL),
            if(t.action_time IS NULL, 'action_time', NULL), if(pay_method IS NULL, 'pay_method', NULL)],
           lambda name: list_contains(present, name)
       ) AS lost_fields
FROM own_records
LEFT JOIN (SELECT * FROM typed_parts WHERE part = 'image') t USING (feed, seq)
LEFT JOIN (
    SELECT feed, seq, list(field) AS present, bool_or(field = 'action_time' AND kind = 'VARCHAR') AS time_is_text
    FROM field_values
    WHERE part = 'image' AND kind <> 'NULL'
    GROUP BY feed, seq
) USING (feed, seq)
WHERE feed = 'recharge_feed' AND json_type(image) = 'OBJECT'
