-- Every field of a record's image, before, after and source, read by each of the four rules.
-- uses: parsed_records
SELECT feed, seq, part, field, kind,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(text, '[+-]?[0-9]+')
            THEN try_cast(text AS BIGINT) END AS as_id,
       CASE WHEN kind = 'NULL' THEN NULL
            WHEN is_number OR (kind = 'VARCHAR' AND regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?'))
            THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS INTEGER)
            ELSE (kind = 'BOOLEAN' AND text = 'true')::INTEGER END AS as_integer,
       CASE WHEN is_number AND trunc(try_cast(text AS DOUBLE)) BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(trunc(text::DOUBLE)::BIGINT * 1000)
            WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 AND text NOT LIKE '0000%'
            THEN try_cast(text AS TIMESTAMP) END AS as_time,
       CASE WHEN kind IN ('OBJECT', 'ARRAY') THEN '' ELSE text END AS as_text
FROM (
    SELECT feed, seq, part, member.key AS field, member.type AS kind, member.value ->> '$' AS text,
           member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
    FROM (
        SELECT feed, seq, unnest(['image', 'before', 'after', 'source']) AS part,
               unnest([image, doc -> '$.before', doc -> '$.after', doc -> '$.source']) AS object
        FROM parsed_records
    ), json_each(object) AS member
    WHERE json_type(object) = 'OBJECT'
)
