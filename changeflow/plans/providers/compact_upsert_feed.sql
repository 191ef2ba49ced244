-- uses: provider_changes
SELECT msg_key, msg_value, seq
FROM provider_changes
QUALIFY seq = max(seq) OVER (PARTITION BY id)
    AND NOT (is_delete AND committed_at < max(committed_at) OVER () - INTERVAL 168 HOUR)
