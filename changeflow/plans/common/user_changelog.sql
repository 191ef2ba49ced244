-- The user feed's keyed images, each with its kind of change.
-- uses: own_records, typed_parts
SELECT seq, row_kind, user_id, username, phone_num, login_time, status
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY seq) = 2 AS moves,
           CASE WHEN op = 'u' AND NOT moves THEN if(part = 'before', '-U', '+U')
                WHEN op IN ('u', 'd') AND part = 'before' THEN '-D'
                WHEN op IN ('u', 'r', 'c') AND part = 'after' THEN '+I' END AS row_kind
    FROM own_records
    JOIN typed_parts USING (feed, seq)
    WHERE feed = 'user_feed' AND part IN ('before', 'after') AND user_id IS NOT NULL
)
WHERE row_kind IS NOT NULL
