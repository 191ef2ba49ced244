-- The puts and removals of the provider table in every database.
SELECT db_name, seq, false AS is_delete, after_row.id AS id, after_row.name AS name,
       after_row.description AS description,
       make_timestamp(epoch_us(committed_at)) AS committed_at, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM provider_log
WHERE table_name = 't_provider' AND op IN ('r', 'c', 'u') AND after_row.id IS NOT NULL
UNION
SELECT db_name, seq, true, before_row.id, NULL, NULL,
       make_timestamp(epoch_us(committed_at)), make_timestamp(epoch_us(arrived_at))
FROM provider_log
WHERE table_name = 't_provider' AND before_row.id IS NOT NULL
  AND (op = 'd' OR (op = 'u' AND before_row.id <> after_row.id))
