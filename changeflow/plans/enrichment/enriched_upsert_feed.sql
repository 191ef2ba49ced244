-- uses: enriched_recharges
SELECT seq, to_json({'id': id})::VARCHAR AS msg_key, if(op = 'd', NULL, message) AS msg_value
FROM enriched_recharges
WHERE id IS NOT NULL
