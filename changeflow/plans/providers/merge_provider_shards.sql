-- uses: shard_changes
SELECT *, (count(*) OVER (PARTITION BY id))::INTEGER AS shards_with_id
FROM (
    SELECT db_name, id, name, description, seq AS last_seq
    FROM shard_changes
    WHERE db_name IN ('catalog', 'catalog_east', 'catalog_west')
    QUALIFY seq = max(seq) OVER (PARTITION BY db_name, id) AND NOT is_delete
)
