-- uses: own_records, valid_changes
SELECT feed, seq,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') OR json_type(doc) = 'NULL' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(image, '$.user_id') <> 'NULL' THEN 'bad_key'
            ELSE 'missing_key' END AS reason,
       payload
FROM own_records
ANTI JOIN valid_changes USING (feed, seq)
