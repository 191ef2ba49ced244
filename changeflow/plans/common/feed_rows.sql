-- Every delivered row of both raw feeds, and whether it belongs to the feed's own table.
SELECT 'user_feed' AS feed, seq, db_name, table_name, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
       db_name = 'topup' AND table_name = 'user_info' AS is_own
FROM user_feed
UNION ALL
SELECT 'recharge_feed', seq, db_name, table_name, make_timestamp(epoch_us(arrived_at)), payload,
       db_name = 'topup' AND table_name = 'recharge_info'
FROM recharge_feed
