-- uses: own_records, valid_changes
WITH repaired AS (
    SELECT feed, seq, if(json_type(doc) = 'VARCHAR', 'unquoted', 'unwrapped') AS repair,
           if(json_type(doc) = 'VARCHAR', doc ->> '$', doc ->> '$.payload') AS text,
           CASE WHEN json_valid(text) THEN text::JSON END AS inner_doc
    FROM own_records
    ANTI JOIN valid_changes USING (feed, seq)
    WHERE json_type(doc) = 'VARCHAR' OR json_type(doc, '$.payload') = 'OBJECT'
), keyed AS (
    SELECT *, CASE WHEN json_type(inner_doc, '$.after') <> 'NULL' THEN inner_doc ->> '$.after.user_id'
                   WHEN json_type(inner_doc, '$.before') <> 'NULL' THEN inner_doc ->> '$.before.user_id'
                   ELSE inner_doc ->> '$.user_id' END AS key_text
    FROM repaired
)
SELECT feed, seq, repair,
       if(json_type(inner_doc, '$.op') IN ('OBJECT', 'ARRAY'), '', coalesce(inner_doc ->> '$.op', 'c')) AS op,
       try_cast(key_text AS BIGINT) AS user_id
FROM keyed
WHERE regexp_full_match(key_text, '[+-]?[0-9]+') AND user_id IS NOT NULL
