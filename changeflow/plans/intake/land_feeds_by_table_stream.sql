-- uses: feed_rows
SELECT DISTINCT feed, seq, table_name, arrived_at::DATE AS arrival_date, payload
FROM feed_rows
WHERE db_name = 'topup' AND table_name IN ('user_info', 'recharge_info')
