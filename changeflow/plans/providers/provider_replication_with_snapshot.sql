-- uses: provider_changes
SELECT 300000000000 AS seq, to_json({'id': id})::VARCHAR AS msg_key,
       to_json({'id': id, 'name': name, 'description': description})::VARCHAR AS msg_value, true AS from_snapshot
FROM t_provider
UNION ALL
SELECT seq, msg_key, msg_value, false FROM provider_changes WHERE seq > 300000000000
