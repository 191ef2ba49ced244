-- The puts and removals of the main provider table, with their upsert records.
-- uses: shard_changes
SELECT *, to_json({'id': id})::VARCHAR AS msg_key,
       CASE WHEN NOT is_delete THEN to_json({'id': id, 'name': name, 'description': description})::VARCHAR END
           AS msg_value
FROM shard_changes
WHERE db_name = 'catalog'
