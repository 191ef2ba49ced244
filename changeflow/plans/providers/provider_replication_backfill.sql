-- uses: provider_changes
SELECT seq, msg_key, msg_value, row_number() OVER (PARTITION BY id ORDER BY seq) AS record_no FROM provider_changes
