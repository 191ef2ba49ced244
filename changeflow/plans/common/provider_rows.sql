-- The provider table's own log rows, once each.
SELECT DISTINCT seq, op, before_row, after_row,
       make_timestamp(epoch_us(committed_at)) AS committed_at, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM provider_log
WHERE db_name = 'catalog' AND table_name = 't_provider'
