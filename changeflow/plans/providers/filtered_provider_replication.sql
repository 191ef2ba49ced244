-- uses: provider_changes
SELECT seq, msg_key, shown AS msg_value
FROM (
    SELECT *, if(description IS NULL, NULL, to_json({'id': id, 'name': name})::VARCHAR) AS shown FROM provider_changes
)
QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY id ORDER BY seq)
