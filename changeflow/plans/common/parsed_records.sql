-- The feeds' records, once each, with their parsed document, op and image.
-- uses: feed_rows
SELECT *,
       CASE WHEN json_type(doc, '$.op') IN ('OBJECT', 'ARRAY') THEN '' ELSE coalesce(doc ->> '$.op', 'c') END AS op,
       CASE WHEN json_type(doc, '$.after') <> 'NULL' THEN 'after'
            WHEN json_type(doc, '$.before') <> 'NULL' THEN 'before'
            ELSE 'root' END AS image_from,
       CASE image_from WHEN 'root' THEN doc ELSE json_extract(doc, '$.' || image_from) END AS image
FROM (
    SELECT DISTINCT feed, seq, table_name, arrived_at, payload, is_own,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM feed_rows
)
