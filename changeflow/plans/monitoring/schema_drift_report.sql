-- uses: valid_changes, field_values
WITH declared AS (
    SELECT feed, seq, unnest(if(
        feed = 'user_feed',
        ['user_id', 'username', 'phone_num', 'login_time', 'status'],
        ['id', 'user_id', 'price', 'action_time', 'pay_method', 'remark']
    )) AS field, true AS listed
    FROM valid_changes
), carried AS (
    SELECT feed, seq, field, kind FROM field_values SEMI JOIN valid_changes USING (feed, seq) WHERE part = 'image'
)
SELECT feed, field,
       CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       listed IS NOT NULL AS is_declared, count(*) AS change_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM carried
FULL JOIN declared USING (feed, seq, field)
GROUP BY ALL
