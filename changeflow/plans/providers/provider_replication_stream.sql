-- uses: provider_changes
SELECT seq, msg_key, msg_value FROM provider_changes
